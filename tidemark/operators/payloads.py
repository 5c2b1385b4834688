"""Classify, flatten and type landed JSON payloads.

Everything here is row-local: a body is parsed once with a declared schema
(`from_json`) that keeps bars and observations as text, and each of those is then
parsed on its own, so one broken entry never hides the others.  The validity of
a whole body is decided with higher-order functions over its bar map or
observation array.  The ingest path therefore runs as one narrow stage per
feed: scan, parse, classify, explode, cast, write, with no shuffle.

Input frames carry the payload shape of `sources.landing.payloads`:
feed, extract_date, entity, file_path, body, landed_at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas

SERIES_KEY = "Time Series (Daily)"
PRICE_FIELDS = (("1. open", "open_price"), ("2. high", "high_price"), ("3. low", "low_price"),
                ("4. close", "close_price"), ("5. volume", "volume"))
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def json_object_keys_strict(body: Column) -> Column:
    """Top-level keys when the whole body is one JSON object, else NULL.

    `json_object_keys` stops after the object's closing brace, so text trailing
    it would pass unnoticed; put in brackets, the body must be an array of one.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.when(alone, F.json_object_keys(body))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later filters and expressions read instead of computing them again.

    The optimizer copies a plain column's expression into every filter and use
    above it, which would parse a body many times over.  It never moves anything
    through a generator, so the columns come from one that yields a single row.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline_outer(F.array(row)))


def strict_date(text: Column) -> Column:
    """yyyy-MM-dd text (surrounding blanks allowed) as a valid date, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(_DATE_TEXT), t.try_cast("date"))


def typed(text: Column, dtype: str) -> Column:
    """Text cast to a number type; NULL when missing or not exactly such a number.

    A number with more decimals than the type holds is not rounded but refused.
    """
    t = F.trim(text)
    if dtype == "bigint":
        return t.try_cast(dtype)
    return F.when(t.try_cast(dtype) == t.try_cast("decimal(38,18)"), t.try_cast(dtype))


def _field_type(column: str) -> str:
    return "bigint" if column == "volume" else "decimal(12,4)"


# ---------------------------------------------------------------- prices


def parse_prices(payloads: DataFrame) -> DataFrame:
    """Adds `status`, `error` and the parsed bar map `bars` to each price payload.

    Status: malformed (not a JSON object), api_error ('Error Message' key),
    rate_limited ('Note' key), empty (no or empty bar map) or ok.
    """
    parsed = computed_once(payloads, _doc=F.from_json("body", schemas.PRICE_PAYLOAD),
                           _keys=json_object_keys_strict(F.col("body")))
    keys, bars = F.col("_keys"), F.col("_doc")[SERIES_KEY]
    status = (F.when(keys.isNull(), "malformed")
              .when(F.array_contains(keys, "Error Message"), "api_error")
              .when(F.array_contains(keys, "Note"), "rate_limited")
              .when(bars.isNull() | (F.size(bars) == 0), "empty")
              .otherwise("ok"))
    parsed = (parsed.withColumn("status", status)
              .withColumn("error", F.when(F.col("status") == "api_error", F.col("_doc")["Error Message"])
                          .when(F.col("status") == "rate_limited", F.col("_doc")["Note"]))
              .withColumn("meta_symbol", F.col("_doc")["Meta Data"]["2. Symbol"]))
    each = F.transform_values(bars, lambda _, bar: F.from_json(bar, schemas.PRICE_BAR))
    return computed_once(parsed, bars=F.when(F.col("status") == "ok", each)).drop("_doc", "_keys")


def _bar_is_bad(entry: Column) -> Column:
    """An entry whose key is not a date or whose fields are missing or not numbers."""
    bar = entry["value"]
    bad = strict_date(entry["key"]).isNull() | bar.isNull()
    for src, dst in PRICE_FIELDS:
        bad = bad | typed(bar[src], _field_type(dst)).isNull()
    return bad


def price_body_invalid(bars: Column) -> Column:
    """True when any entry of an ok body fails to type (the whole body is quarantined)."""
    return F.exists(F.map_entries(bars), _bar_is_bad)


def explode_bars(parsed: DataFrame) -> DataFrame:
    """One row per bar of each ok payload with the typed fields (NULL where a field fails)."""
    rows = parsed.where(F.col("status") == "ok").select(
        "feed", "extract_date", F.col("entity").alias("symbol"), "file_path",
        F.explode_outer("bars").alias("entry_date", "bar"))
    return rows.select(
        "symbol", strict_date(F.col("entry_date")).alias("date"),
        *[typed(F.col("bar")[src], _field_type(dst)).alias(dst) for src, dst in PRICE_FIELDS],
        "extract_date", "entry_date", "file_path")


def flatten_prices(parsed: DataFrame) -> DataFrame:
    """Typed bars of ok payloads; an entry with any missing or untypable field gives no row."""
    out = explode_bars(parsed)
    ok = F.col("date").isNotNull()
    for _, dst in PRICE_FIELDS:
        ok = ok & F.col(dst).isNotNull()
    return out.where(ok).select("symbol", "date", *[d for _, d in PRICE_FIELDS], "extract_date")


# ---------------------------------------------------------------- observations


def parse_observations(payloads: DataFrame) -> DataFrame:
    """Adds `status`, `error` and the observation array `obs` to each indicator payload.

    Status: malformed (not a JSON object), api_error ('error_code' key, whatever
    its value), empty (no or empty 'observations') or ok.
    """
    parsed = computed_once(payloads, _doc=F.from_json("body", schemas.OBSERVATION_PAYLOAD),
                           _keys=json_object_keys_strict(F.col("body")))
    keys, obs = F.col("_keys"), F.col("_doc")["observations"]
    status = (F.when(keys.isNull(), "malformed")
              .when(F.array_contains(keys, "error_code"), "api_error")
              .when(obs.isNull() | (F.size(obs) == 0), "empty")
              .otherwise("ok"))
    parsed = (parsed.withColumn("status", status)
              .withColumn("error", F.when(F.col("status") == "api_error", F.col("_doc")["error_message"])))
    each = F.transform(obs, lambda o: F.from_json(o, schemas.OBSERVATION))
    return computed_once(parsed, obs=F.when(F.col("status") == "ok", each)).drop("_doc", "_keys")


def _observation_is_bad(o: Column) -> Column:
    value = o["value"]
    return (o.isNull() | strict_date(o["date"]).isNull() | value.isNull()
            | ((value != ".") & typed(value, "decimal(18,4)").isNull()))


def observation_body_invalid(obs: Column) -> Column:
    return F.exists(obs, _observation_is_bad)


def flatten_observations(parsed: DataFrame) -> DataFrame:
    """One row per observation of each ok payload: date (NULL if not a date) and raw value text."""
    rows = parsed.where(F.col("status") == "ok").select(
        F.col("entity").alias("series_id"), "extract_date", "file_path",
        F.explode_outer("obs").alias("o"))
    return rows.select("series_id", "extract_date", strict_date(F.col("o")["date"]).alias("date"),
                       F.col("o")["value"].alias("value_text"), F.col("o")["date"].alias("date_text"),
                       "file_path")


def drop_missing(flat: DataFrame) -> DataFrame:
    """Drop the '.' missing marker, then type the value; untypable or NULL values leave no row."""
    return (flat.where(~F.col("value_text").eqNullSafe("."))
            .select("series_id", "extract_date", "date",
                    typed(F.col("value_text"), "decimal(18,4)").alias("value"))
            .where(F.col("value").isNotNull()))


# ---------------------------------------------------------------- coercion problems


def _problem(field_text: Column, typed_value: Column, kind: str) -> Column:
    return (F.when(field_text.isNull(), "missing")
            .when(typed_value.isNull(), kind))


def price_coercion_errors(parsed: DataFrame) -> DataFrame:
    """One row per bar field (or map key) of an ok price body that is missing or untypable."""
    rows = parsed.where(F.col("status") == "ok").select(
        "file_path", F.explode_outer("bars").alias("entry_date", "bar"))
    checks = [F.struct(F.lit("date").alias("field"), F.col("entry_date").alias("raw_text"),
                       F.when(strict_date(F.col("entry_date")).isNull(), "not_a_date").alias("problem"))]
    for src, dst in PRICE_FIELDS:
        text = F.col("bar")[src]
        checks.append(F.struct(F.lit(src).alias("field"), text.alias("raw_text"),
                               _problem(text, typed(text, _field_type(dst)), "not_a_number")
                               .alias("problem")))
    return (rows.select(F.lit("stocks").alias("feed"), "file_path", "entry_date",
                        F.inline(F.array(*checks)))
            .where(F.col("problem").isNotNull()))


def observation_coercion_errors(parsed: DataFrame) -> DataFrame:
    """One row per observation field of an ok indicator body that is missing or untypable."""
    rows = parsed.where(F.col("status") == "ok").select("file_path", F.explode_outer("obs").alias("o"))
    date_text, value = F.col("o")["date"], F.col("o")["value"]
    checks = [
        F.struct(F.lit("date").alias("field"), date_text.alias("raw_text"),
                 _problem(date_text, strict_date(date_text), "not_a_date").alias("problem")),
        F.struct(F.lit("value").alias("field"), value.alias("raw_text"),
                 F.when(value.isNull(), "missing")
                 .when((value != ".") & typed(value, "decimal(18,4)").isNull(), "not_a_number")
                 .alias("problem")),
    ]
    return (rows.select(F.lit("econ").alias("feed"), "file_path",
                        date_text.alias("entry_date"), F.inline(F.array(*checks)))
            .where(F.col("problem").isNotNull()))
