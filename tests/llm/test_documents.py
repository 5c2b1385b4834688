"""Quality, duplicates, benchmark leaks, shards and rules on small documents."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.frames import documents, words
from tidemark.llm import decontamination, jaccard_join, quality_classifier, quality_rules, sharding, substring_dedup

ODD = [None, "", " \n ", "a", "a", "word " * 30_000]


def similar_groups(rows, width, percent):
    """Every pair compared."""
    sets, parent = {}, {}
    for doc, text in rows:
        w = (text or "").encode().lower().split()
        n = min(width, len(w))
        sets[doc], parent[doc] = ({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()), doc

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {doc: (len(s), root(doc)) for doc, s in sets.items()}


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_at_the_threshold_share_a_part(percent):
    rng = np.random.default_rng(percent)
    for _ in range(1500):
        # `own` hashes on either side next to the shared ones: just similar enough
        own = int(rng.integers(1, 40))
        both = -(-percent * 2 * own // (100 - percent))
        left = int(rng.integers(0, 2 * own + 1))
        hashes = rng.integers(0, 2**64, both + 2 * own, np.uint64)
        a, b = np.sort(hashes[:both + left]), np.sort(np.delete(hashes, slice(both, both + left)))
        assert np.intersect1d(jaccard_join.part_keys(a, percent), jaccard_join.part_keys(b, percent)).size


@pytest.mark.parametrize("width,percent,tile,room", [(3, 90, 1024, 4096), (5, 80, 8, 4096), (5, 80, 8, 20)])
def test_similar_documents_equal_comparing_every_pair(spark, monkeypatch, width, percent, tile, room):
    monkeypatch.setattr(jaccard_join, "TILE", tile)
    monkeypatch.setattr(jaccard_join, "ROOM", room)
    rng, texts = random.Random(1), list(ODD)
    for size in (2, 4, 12, 40, 40, 150, 400):
        base = words(rng, size).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 12)):
                copy[rng.randrange(size)] = words(rng, 1)
            texts.append(" ".join(copy))
    docs = documents(spark, texts).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           jaccard_join.jaccard_components(docs, width, percent).collect()}
    assert got == similar_groups(enumerate(texts), width, percent)


def test_texts_that_share_a_passage_in_turn_are_not_all_compared(spark):
    rng = random.Random(5)
    own = [words(rng, 100) for _ in range(61)]
    docs = documents(spark, [f"{a} {b}" for a, b in zip(own, own[1:])])
    found = jaccard_join._shared_keys(docs.select("doc_id", "text"), 5, 80)
    sets = found.where("n IS NOT NULL").select("doc_id", F.col("doc_id").alias("one"), "n")
    sizes = jaccard_join.candidate_groups(found.where("n IS NULL"), sets).groupBy("group").count()
    assert 2 <= sizes.agg(F.max("count")).first()[0] <= 3


def test_bit_counts_never_hide_an_overlap():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 300, n).astype(np.uint64) * np.uint64(7919)) for n in (5, 50, 200, 220)]
    maps = jaccard_join.bitmaps(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            bound = (len(a) + len(b) - int(np.bitwise_count(maps[i] ^ maps[j]).sum())) // 2
            assert bound >= len(np.intersect1d(a, b))


@pytest.mark.parametrize("size", [900, 3_000, 20_000])
def test_unrelated_sets_of_any_size_are_told_apart_by_bit_counts(monkeypatch, size):
    rng = np.random.default_rng(size)
    sets = [np.unique(rng.integers(0, 2**64, size, np.uint64)) for _ in range(20)]
    monkeypatch.setattr(np, "intersect1d", None)  # an exact comparison would fail
    assert jaccard_join.tile_links(np.arange(20), sets, np.ones(20, bool), 80) == []


def test_passages_are_cut_from_all_but_the_first_document(spark):
    rng = random.Random(3)
    passage = "Start " + words(rng, 55) + "."
    own = [words(rng, 60) for _ in range(3)]
    texts = [f"{own[0]}\n{passage}\n", f"{own[1]} {passage} {own[1][::-1]}", own[2], passage, *ODD]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 0"))  # a repeated row is the same document
    got = substring_dedup.remove_repeats(docs)
    assert got.columns == [*[c for c in docs.columns if c != "removed"], "removed"]
    rows = {r.doc_id: r for r in got.collect()}
    assert got.count() == len(texts) + 1
    assert rows[0].text == texts[0] and rows[2].text == own[2] and rows[3].text == ""
    assert passage not in rows[1].text and own[1] in rows[1].text and own[1][::-1] in rows[1].text
    (cut,) = rows[1].removed
    assert texts[1][cut.start:cut.end] == passage and rows[1].n_chars == len(rows[1].text)
    assert [rows[4 + i].text for i in range(5)] == ODD[:5]


def test_passages_starting_inside_a_sentence_and_loops_are_cut(spark):
    rng = random.Random(8)
    river = "under an old stone bridge the river runs past many narrow gardens and dark mills down".split()
    passage = " ".join(rng.choice(river) + rng.choice(["", "s", "ed"]) for _ in range(55))
    own = [words(rng, 60) for _ in range(3)]
    loop = "of " * 300
    capitals = [" ".join(f"{rng.choice('ABCDEFG')}{rng.randrange(400)}" for _ in range(80)) for _ in range(40)]
    texts = [f"{own[0]} {passage} {own[0]}", f"{own[1]} {passage} {own[2]}", loop, loop + "end", *capitals]
    rows = {r.doc_id: r for r in substring_dedup.remove_repeats(documents(spark, texts)).collect()}
    left = rows[1].text.split()
    assert set(own[1].split() + own[2].split()) <= set(left) and len(left) < 120 + 20
    assert len(rows[3].text.split()) < 20
    assert all(rows[4 + i].text == text for i, text in enumerate(capitals))


def test_text_of_units_known_from_several_documents_stays(spark):
    rng = random.Random(4)
    goods = [f"g{i}, " for i in range(60)]
    lists = ["".join(rng.sample(goods, 40)) + words(rng, 5) for _ in range(30)]
    shared = "".join(goods[:45])
    texts = [*lists, f"{words(rng, 40)}. {shared}{words(rng, 40)}", f"{words(rng, 40)}. {shared}{words(rng, 40)}"]
    rows = {r.doc_id: r for r in substring_dedup.remove_repeats(documents(spark, texts)).collect()}
    assert all(rows[i].text == text for i, text in enumerate(texts[:-1]))
    (cut,) = rows[31].removed
    assert texts[31][cut.start:cut.end].strip() == shared.strip()


def test_runs_cover_a_shared_passage_to_its_ends():
    rng = random.Random(6)
    for _ in range(200):
        n_words = np.array([rng.choice([1, 2, 5, 14, 33]) for _ in range(rng.randrange(1, 20))])
        text_of = np.sort([rng.randrange(3) for _ in n_words])
        first, last = substring_dedup.unit_runs(text_of, n_words, 30)
        assert all(text_of[a] == text_of[b] and n_words[a:b + 1].sum() >= 30 for a, b in zip(first, last, strict=True))
        for a in range(len(n_words)):
            for b in range(a, len(n_words)):
                inside = [range(x, y + 1) for x, y in zip(first, last, strict=True) if a <= x and y <= b]
                if text_of[a] == text_of[b] and n_words[a:b + 1].sum() >= 30:
                    assert set().union(*inside) == set(range(a, b + 1))


def test_leaks_with_other_values_are_found_only_if_consistent(spark):
    items = spark.createDataFrame(
        [(1, "Tom Baker has 3 apples and buys 4 kg of pears, then Tom gives 3 to her friend Joe today."),
         (2, None), (None, "x"), (3, "")], "item_id long, text string")
    docs = documents(spark, [
        "Well, then Tom Baker has 3 apples and buys 4 kg of pears, then Tom gives 3 to her friend Joe today. End.",
        "Eve Stone has 6 apples and buys 9 kg of pears, then Eve gives 6 to her friend Max today.",
        "Eve Stone has 6 apples and buys 9 kg of pears, then Zoe gives 8 to her friend Max today.",
        "Tom went home and had pears for lunch with all of his old friends.", *ODD])
    got = {r.doc_id: (r.item_id, r.same_values) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {0: (1, True), 1: (1, False)}
    kept = decontamination.drop_leaks(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(2, 10))


def leaks(spark, items, texts):
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.same_values for r in decontamination.find_leaks(documents(spark, texts), items).collect()}


def test_leaks_with_other_names_at_sentence_starts_are_found(spark):
    ann = "Ann has 5 red apples and buys 3 more. Ann eats 2 of them. How many apples does Ann have now?"
    texts = [ann.replace("Ann", "Bob"), ann.replace("Ann", "Mary Ann"), "Question\n" + ann]
    assert leaks(spark, [ann], texts) == {(0, 0): False, (1, 0): False, (2, 0): True}


def test_leaks_with_a_word_more_or_fewer_are_found(spark):
    rng = random.Random(2)
    item = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(39)] + ["12"]
    texts = [" ".join([*item[:20], "really", *item[20:]]), " ".join([*item[:20], *item[21:]]), " ".join(item[:20])]
    assert leaks(spark, [" ".join(item)], texts) == {(0, 0): True, (1, 0): True}


def test_each_item_of_a_template_is_compared_by_its_own_values(spark):
    item = "a farmer sells {} eggs on the first day and then another {} eggs on the day after that"
    items = [item.format(5, 5), item.format(5, 3), item.format(7, 4)]
    assert leaks(spark, items, [items[1]]) == {(0, 1): True, (0, 2): False}


def chinese(rng, n):
    return "".join(chr(rng.randrange(0x4E00, 0x9FA5)) + rng.choice(["", "", "", "", "", "，", "。"]) for _ in range(n))


def test_leaks_and_repeats_in_scripts_without_spaces_are_found(spark):
    rng = random.Random(9)
    passage, own = "。" + chinese(rng, 600) + "。", [chinese(rng, 200) + "。" for _ in range(4)]
    texts = [own[0] + passage, own[1] + passage + own[2], own[3]]
    assert leaks(spark, [passage], texts) == {(0, 0): True, (1, 0): True}
    rows = {r.doc_id: r.text for r in substring_dedup.remove_repeats(documents(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: rows[1], 2: own[3]}
    assert rows[1].replace("。", "") == (own[1] + own[2]).replace("。", "")


def test_short_and_number_heavy_items_are_found_word_for_word(spark):
    items = ["Name the capital city of northern France?", "What is 12 + 30 * 7?", "3 5 8 13 21 34 55 89 144", "Why me?",
             "7*6=42"]
    texts = ["Quiz: name the capital city of northern France! Easy.", "name the capital city of southern France",
             "What is 12 + 30 * 7? It is 222.", "What is 12 + 30 * 8?", "1 2 3 5 8 13 21 34 55 89 144 233",
             "3 5 8 13 21 34 55 89 145", "Why me?", "So 7 * 6 = 42.", *ODD]
    assert leaks(spark, items, texts) == {(0, 0): True, (2, 1): True, (4, 2): True, (7, 4): True}


def test_classifier_on_held_out_labels(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    rows = quality_classifier.score_documents(docs, labels).join(labels, "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert np.mean([r.predicted == r.quality for r in held]) > 0.95
    assert np.mean([r.predicted == 0 for r in held if r.quality == 0]) > 0.8


def test_training_texts_stay_in_spark_tasks(spark, monkeypatch):
    docs = documents(spark, [f"text {i} {'good' if i % 2 else 'bad'}" for i in range(30)])
    monkeypatch.setattr(quality_classifier, "features", None)  # only here, not in the tasks
    assert quality_classifier.fit_on_labels(docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")).word_weights.any()


def test_scores_by_squares_equal_scores_by_pairs():
    model = quality_classifier.fit(["good words here", "bad ### ###", "fine text", "### bad"], [1, 0, 1, 0])
    buckets, starts, figures = quality_classifier.features(["some words ### here"])
    x = model.scaled(figures)[0]
    weights = np.concatenate([model.word_weights[buckets], model.figure_weights])
    vectors = np.concatenate([model.word_factors[buckets], model.figure_factors])
    value = np.concatenate([np.full(len(buckets), len(buckets) ** -0.5), x])
    pairs = sum(vectors[i] @ vectors[j] * value[i] * value[j] for i in range(len(value)) for j in range(i))
    assert np.isclose(model.parts(buckets, starts, x[None])[0][0], model.bias + weights @ value + pairs)


def test_without_labels_every_document_scores_a_half(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents(spark, ODD)
    assert {r.score for r in quality_classifier.score_documents(docs, labels).collect()} == {0.5}
    assert quality_classifier.keep_good_documents(docs, labels).columns == docs.columns


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(4)
    for _ in range(500):
        w = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(25))]
        runs = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {i + k for i in range(len(w) - 2) for k in range(3) if runs[tuple(w[i:i + 3])] > 1}
        assert quality_rules.repeated_words(w) == len(covered)


def test_rules_keep_prose_and_drop_symbols(spark):
    rng = random.Random(5)
    prose = [" ".join(rng.choice("the of and to a river house walks over green hills slowly".split())
                      for _ in range(150)) + f" {i}" for i in range(12)]
    noise = " ".join(f"%%{rng.randrange(9**6)}##|" for _ in range(150))
    rows = {r.doc_id: r for r in quality_rules.apply_rules(documents(spark, [*prose, noise, "one\n\none\nthe #", *ODD])).collect()}
    assert all(rows[i].kept for i in range(12)) and not any(rows[i].kept for i in range(12, 20))
    assert not rows[12].base_failed
    assert tuple(rows[13][m] for m in quality_rules.MEASURES) == (4, 10, 1, 1, 0)


def test_words_are_what_white_space_separates():
    rng = random.Random(8)
    for _ in range(300):
        text = "".join(rng.choice("ab 中文字ไทยé#\t\n\x0b\u3000\x85\xa0") for _ in range(rng.randrange(60)))
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = Counter(zip(found, found[1:], found[2:], strict=False))
        repeated = {i + k for i in range(len(found) - 2) for k in range(3) if runs[tuple(found[i:i + 3])] > 1}
        assert quality_rules.measure(text)[0] == [len(found), sum(map(len, found)), text.count("#"),
                                                  len(lines) - len(set(lines)), len(repeated)]


def test_rules_keep_prose_in_every_language_of_the_corpus(spark):
    rng = random.Random(5)
    english, russian = "the of and to a river house walks over green hills slowly", "и в не на что река дом идёт через зелёные холмы медленно"
    texts = [" ".join(rng.choice(words.split()) for _ in range(150)) for words in [english] * 8 + [russian] * 8]
    texts += [" ".join("".join(rng.choices("的一是不了人我在有他这为之大来以个中上们", k=6)) for _ in range(70)) for _ in range(8)]
    texts += [" ".join(f"%%{rng.randrange(9**6)}##|" for _ in range(150))]
    langs = ["en"] * 8 + ["ru"] * 8 + ["zh"] * 8 + ["ru"]
    docs = spark.createDataFrame(list(zip(range(25), langs, texts, strict=True)), "doc_id long, lang string, text string")
    assert {r.doc_id for r in quality_rules.apply_rules(docs).collect() if r.kept} == set(range(24))


def test_shards_have_gapless_slots_and_growth_moves_rows_only_to_the_new_shard(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 9 = 0, NULL, repeat('é', id % 7)) AS text")
    rows = sharding.assign_shards(docs.union(docs.limit(5)), 16).collect()
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n)) and 120 < n < 260
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {16} and 100 < len(moved) < 260
    one = next(r for r in rows if r.doc_id == 4)
    assert (one.size, one.text_crc32) == (9, zlib.crc32(("é" * 4).encode()))
    many = docs.select(sharding.jump_shard(docs.doc_id, 1000).alias("s")).distinct()
    assert many.count() > 900 and many.agg({"s": "max"}).first()[0] < 1000


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (jaccard_join.keep_one_of_each(none), substring_dedup.remove_repeats(none),
                   decontamination.drop_leaks(none, items), quality_rules.apply_rules(none), sharding.assign_shards(none)):
        assert result.count() == 0
