"""Find benchmark questions in documents, also with other numbers and names.

Numbers, units and names become typed placeholders, in documents and benchmark items alike.
Every window of eight words of such a template is hashed, and documents are joined with items
on these hashes.  Where the windows of a document cover enough of an item, with a few words more or
fewer in between, the values behind the placeholders are compared: one value of the item must
always stand for the same value in the document.

Items too short for a window, or made up of little but numbers, would match by chance.  They are
found only word for word, from the hash of their first four words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import shipped, stored
from tidemark.sources.tables import read_table

#: Words that start sentences and aren't names.
STARTS = """a after all also although and any are as at because before both but by can could did do does during each every
find first for from given has have he her here his how however i if in is it its let many most my no not now of on one
only or other our she should since so some suppose that the their then there these they this those to two under until
was we were what when where which while who whose why with would yes you your
aber alle als am an auf aus bei bevor da damit dann das dass dem den der des die diese dieser dieses ein eine einem einen
einer er es für hat ich ihr im ist jede jeder jedes kann man mit nach nicht noch nun ob oder sein seine sie sind und unter
von vor wann warum welche welcher welches wenn wer wie wir wo zu zum zur zwei
à après au aux avant avec ce ces cette chaque comment dans de donc du elle elles en est et il ils je la le les leur mais
nous où par pour pourquoi quand que quel quelle quelles quels qui sa ses si son sur tous un une vous
al antes cada como cómo con cuando cuándo cuánto cuánta cuántos cuántas del después dónde el ella ellos ese esta este hay
las los para pero por qué quien quién se sin su sus también tiene todos y yo"""
_NAME = (rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}=])(?!(?:{'|'.join(sorted({w.capitalize() for w in STARTS.split()}))})(?!\p{{L}}))"
         r"(?:\p{Lu}\p{Ll}\p{L}*|(?<=[\p{Ll},]\s)\p{Lu}\p{L}*)")
UNITS = "kg|g|mg|km|m|cm|mm|mi|ft|in|lb|oz|l|ml|h|hr|hrs|min|s|sec|ms|mph|kmh|usd|eur|percent"
#: Scripts that don't separate words: Thai to Myanmar, Khmer, and Japanese and Chinese.  Each of their characters
#: counts as a word.  Ranges are tested many times faster than names of scripts.
UNSPACED = r"\u0e01-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\x{20000}-\x{3ffff}"
SIGNS = "+*/=×÷"
#: Words in a window.
WINDOW = 8
#: Windows with fewer real words, free of placeholders, match by their placeholders alone and don't count.
MIN_REAL_WORDS = 4
#: Words whose hash finds items without a window that counts.  Items with fewer words aren't searched.
SHORTEST = 4
#: Share of an item's windows that a document must have.
MIN_COVER = 0.5
#: A copy's parts may be moved against each other by so many words.
MAX_DRIFT = 8


def template_words(text: Column) -> Column:
    """The words of a text, with `<num=5>`, `<unit=kg>` or `<name=ann>` where a value stands.

    Capitalised words are names, also at the start of a sentence, unless they are common there.
    Names side by side are one value.  Punctuation and case don't matter otherwise.
    """
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), "[<>={}]", " ")
    marked = F.regexp_replace(marked, f"[{UNSPACED}]", " $0 ")
    marked = F.regexp_replace(marked, r"\d+(?:[.,:/]\d+)*", "<num=$0>")
    marked = F.regexp_replace(marked, rf"(<num=[^>]*>)\s?((?i:{UNITS}))(?![\p{{L}}\p{{N}}])", "$1 <unit=$2>")
    marked = F.regexp_replace(F.regexp_replace(marked, _NAME, "{$0}"), r"\}\s+\{", "=")
    marked = F.replace(F.replace(marked, F.lit("{"), F.lit("<name=")), F.lit("}"), F.lit(">"))
    plain = F.regexp_replace(marked, r"[^\p{L}\p{N}\s<>=.,:/]+|(?<!\d)[.,:/]+|[.,:/]+(?!\d)", "")
    return F.split(F.trim(F.regexp_replace(F.lower(plain), r"\s+", " ")), " ")


def exact_words(text: Column) -> Column:
    """The lower-cased words and arithmetic signs of a text."""
    apart = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"[{UNSPACED}{SIGNS}]", " $0 ")
    spaced = F.regexp_replace(apart, rf"[^\p{{L}}\p{{M}}\p{{N}}{SIGNS}]+", " ")
    return F.split(F.trim(F.regexp_replace(spaced, " +", " ")), " ")


def without_value(word: Column) -> Column:
    return F.regexp_replace(word, "=[^>]*", "")


def template_windows(texts: DataFrame, size: int = WINDOW) -> DataFrame:
    """`texts` with a `words` column, plus `windows`: a hash for each start of a window.

    `size` is a power of two.

    Explode `windows` with posexplode_outer.  For a plain explode Spark adds a filter on the
    array's size, which evaluates the nested steps again and again.
    """
    joined = F.regexp_replace(F.array_join("words", " "), "=[^> ]*", "")
    out = texts.withColumn("windows", F.transform(F.split(joined, " "), lambda w: F.xxhash64(w)))
    span = 1
    while span < size:  # the hashes of two runs side by side give that of a run twice as long
        n = F.greatest(F.size("windows") - span, F.lit(0))
        out = out.withColumn("windows", F.zip_with(F.slice("windows", F.lit(1), n), F.slice("windows", F.lit(span + 1), n),
                                                   lambda a, b: F.xxhash64(a, b)))
        span *= 2
    return out


def _item_windows(items: DataFrame) -> DataFrame:
    """hash, template, item_at and the number of windows that count in the template."""
    real = F.transform(F.col("words"), lambda w: (~F.contains(w, F.lit("<"))).cast("int"))
    rows = template_windows(items).select("template", real.alias("real"), F.posexplode_outer("windows").alias("item_at", "hash"))
    inside = F.aggregate(F.slice("real", F.col("item_at") + 1, F.lit(WINDOW)), F.lit(0), lambda a, b: a + b)
    counted = rows.where(inside >= MIN_REAL_WORDS).select("hash", "template", "item_at")
    return counted.join(counted.groupBy("template").agg(F.count(F.lit(1)).alias("in_item")), "template")


def _alignments(found: DataFrame) -> DataFrame:
    """Ways to lay an item over a document: `parts` with a shift and the item's windows found there.

    Each shift counts alone and with those near it, which add the windows that it lacks.
    """
    part = F.struct("shift", "windows")
    near = Window.partitionBy("doc_id", "template").orderBy("shift").rangeBetween(-MAX_DRIFT, MAX_DRIFT)
    by_distance = F.array_sort(F.transform("near", lambda p: F.struct(
        F.abs(p["shift"] - F.col("shift")).alias("far"), p["shift"].alias("shift"), p["windows"].alias("windows"))))
    joined = F.aggregate(by_distance, F.array().cast("array<struct<shift:int,windows:array<int>>>"), lambda parts, p: F.concat(
        parts, F.array(F.struct(p["shift"].alias("shift"), F.array_except(p["windows"], F.flatten(parts["windows"])).alias("windows")))))
    ways = F.array(F.array(part), F.filter(joined, lambda p: F.size(p["windows"]) > 0))
    return (found.withColumn("near", F.collect_list(part).over(near))
            .select("doc_id", "template", "in_item", "shift", F.explode(F.array_distinct(ways)).alias("parts"))
            .withColumn("hits", F.size(F.flatten("parts.windows")))
            .where(F.col("hits") >= MIN_COVER * F.col("in_item")))


def _value_pairs() -> Column:
    """Distinct pairs of an item's value and the document's, each part compared at its own shift.

    A name at the item's end may have joined a capitalised word outside the item, and doesn't count then.
    """
    def of_part(p: Column) -> Column:
        start = F.array_min(p["windows"])
        asked = F.slice("words", start + 1, F.array_max(p["windows"]) + WINDOW - start)
        return F.transform(asked, lambda w, i: F.struct(
            w.alias("asked"), F.get("said", start + p["shift"] + i).alias("said"),
            (start + i).isin(0, F.size("words") - 1).alias("at_end")))

    def counts(p: Column) -> Column:
        longer = F.size(F.split(p["said"], "=")) > F.size(F.split(p["asked"], "="))
        return (p["asked"].contains("=") & (without_value(p["asked"]) == without_value(p["said"])) & ~(p["at_end"] & longer))

    pairs = F.filter(F.flatten(F.transform("parts", of_part)), counts)
    return F.array_distinct(F.transform(pairs, lambda p: F.struct(p["asked"].alias("asked"), p["said"].alias("said"))))


def _exact_leaks(given: DataFrame, items: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold all words of an item (item_id, text) in order."""
    items = stored(items.select("item_id", exact_words(F.col("text")).alias("words")).where(F.size("words") >= SHORTEST),
                   "short-items")
    asked = template_windows(items, SHORTEST).select("item_id", F.col("windows")[0].alias("hash"))
    windows = (template_windows(given.select("doc_id", exact_words(F.col("text")).alias("words")), SHORTEST)
               .select("doc_id", F.posexplode_outer("windows").alias("at", "hash")))
    likely = stored(windows.join(stored(asked, "short-windows"), "hash").groupBy("doc_id", "item_id")
                    .agg(F.sort_array(F.collect_set("at")).alias("starts")), "short-candidates")
    texts = given.join(shipped(likely), "doc_id").join(items, "item_id").withColumn("said", exact_words(F.col("text")))
    at = F.get(F.filter("starts", lambda i: F.slice("said", i + 1, F.size("words")) == F.col("words")), F.lit(0))
    return (texts.select("doc_id", "item_id", at.alias("at_word")).where("at_word IS NOT NULL")
            .groupBy("doc_id", "item_id").agg(F.min("at_word").alias("at_word"))
            .select("*", F.lit(1.0).alias("cover"), F.lit(True).alias("same_values")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    `at_word` is where the item would start, `cover` the share of its windows found, and
    `same_values` tells a plain copy from one with other numbers or names.  Items with
    equal templates are searched once, and the values of each are compared.  Items of fewer than
    `SHORTEST` words are never found.  Null and empty texts,
    documents without doc_id and items without item_id match nothing; repeated rows give one result.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", "text", template_words(F.col("text")).alias("words"))
    items = stored(items.withColumn("template", F.xxhash64(F.transform("words", without_value))), "benchmark-items")
    known = stored(_item_windows(items.groupBy("template").agg(F.first("words").alias("words"))), "benchmark-windows")

    given = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    windows = (template_windows(given.select("doc_id", template_words(F.col("text")).alias("words")))
               .select("doc_id", F.posexplode_outer("windows").alias("at", "hash")))
    found = (windows.join(known, "hash")
             .groupBy("doc_id", "template", (F.col("at") - F.col("item_at")).alias("shift"))
             .agg(F.collect_set("item_at").alias("windows"), F.first("in_item").alias("in_item")))
    likely = stored(_alignments(found), "leak-candidates")

    texts = given.join(shipped(likely), "doc_id").select(
        "doc_id", "template", "shift", "parts", "hits", "in_item", template_words(F.col("text")).alias("said"))
    checked = (texts.join(items.drop("text"), "template").withColumn("values", _value_pairs())
               .where(F.size("values") == F.size(F.array_distinct(F.transform("values", lambda p: p["asked"])))))
    short = items.join(known, "template", "left_anti").select("item_id", "text")
    return (checked.groupBy("doc_id", "item_id")
            .agg(F.min("shift").alias("at_word"), F.max(F.col("hits") / F.col("in_item")).alias("cover"),
                 F.max(F.forall("values", lambda p: p["asked"] == p["said"])).alias("same_values"))
            .union(_exact_leaks(given, short)))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = stored(find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked")).distinct(), "leaks")
    return docs.join(shipped(found), docs["doc_id"] == found["leaked"], "left_anti")


def find_benchmark_leaks(spark, root: str) -> DataFrame:
    """Benchmark items in any document."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
