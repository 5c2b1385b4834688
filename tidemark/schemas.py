"""Declared schemas of the warehouse's tables and landed payloads.

Nothing is inferred: the raw tables, the seed and the payloads all have fixed
shapes, and inferring a price payload would turn every date into a struct field.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
VALUE = T.DecimalType(18, 4)

LANDING = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

STOCK_PRICES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open_price", PRICE),
    T.StructField("high_price", PRICE),
    T.StructField("low_price", PRICE),
    T.StructField("close_price", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("extract_date", T.DateType()),
])

STOCK_SPLITS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("new_shares", T.LongType()),
    T.StructField("old_shares", T.LongType()),
])

ECON_INDICATORS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", VALUE),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("extract_date", T.DateType()),
])

COMPANIES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("market_cap_tier", T.StringType()),
])

COMPANY_SEED_RUNS = T.StructType(
    [T.StructField("run_at", T.TimestampNTZType())] + list(COMPANIES.fields))

TRACKED_UNIVERSE = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("added_on", T.DateType()),
])

# One bar of a price payload: every field arrives as text.
PRICE_BAR = T.StructType([
    T.StructField("1. open", T.StringType()),
    T.StructField("2. high", T.StringType()),
    T.StructField("3. low", T.StringType()),
    T.StructField("4. close", T.StringType()),
    T.StructField("5. volume", T.StringType()),
])

PRICE_PAYLOAD = T.StructType([
    T.StructField("Meta Data", T.MapType(T.StringType(), T.StringType())),
    T.StructField("Time Series (Daily)", T.MapType(T.StringType(), T.StringType())),
    T.StructField("Error Message", T.StringType()),
    T.StructField("Note", T.StringType()),
])

OBSERVATION = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("value", T.StringType()),
])

OBSERVATION_PAYLOAD = T.StructType([
    T.StructField("observations", T.ArrayType(T.StringType())),
    T.StructField("error_code", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

STG_STOCK_PRICES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open_price", PRICE),
    T.StructField("high_price", PRICE),
    T.StructField("low_price", PRICE),
    T.StructField("close_price", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

STG_ECON_INDICATORS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("observation_date", T.DateType()),
    T.StructField("observation_value", VALUE),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FCT_DAILY_PRICES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open_price", PRICE),
    T.StructField("high_price", PRICE),
    T.StructField("low_price", PRICE),
    T.StructField("close_price", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("daily_change", T.DecimalType(13, 4)),
    T.StructField("daily_return_pct", T.DecimalType(22, 4)),
    T.StructField("price_change_from_prev", T.DecimalType(13, 4)),
    T.StructField("moving_avg_5d", PRICE),
    T.StructField("moving_avg_20d", PRICE),
])

FCT_ECON_READINGS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("observation_date", T.DateType()),
    T.StructField("observation_value", VALUE),
    T.StructField("prev_value", VALUE),
    T.StructField("change_from_prev", T.DecimalType(19, 4)),
    T.StructField("pct_change_from_prev", T.DecimalType(28, 4)),
])

SNAP_COMPANY = T.StructType(list(COMPANIES.fields) + [
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])

DIM_COMPANY = T.StructType(
    [T.StructField("company_key", T.StringType())] + list(SNAP_COMPANY.fields)
    + [T.StructField("is_current", T.BooleanType())])

# Tracked seed columns: a change in any of them opens a new company version.
TRACKED_COMPANY_COLUMNS = ("company_name", "sector", "industry", "market_cap_tier")


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
