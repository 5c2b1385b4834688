"""From landed payloads to the raw tables, and reports on what landed.

Both feeds are processed as one narrow stage each (parse, classify, explode,
cast).  The raw table is replaced in full on every load, duplicates across
extracts included, after the rows have been written and validated; malformed
and invalid payloads go to a quarantine table with their reason.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.times import ntz_literal
from tidemark.operators import payloads as P
from tidemark.session import new_run_dir
from tidemark.sources import landing as L
from tidemark.sources import tables
from tidemark.sources.fact_store import Commit, FactTable

DEFAULT_AS_OF = dt.datetime(2027, 1, 4, 18, 30, 0)

QUARANTINE_COLUMNS = ["feed", "file_path", "extract_date", "entity", "reason", "error"]


@dataclass(frozen=True)
class LoadResult:
    """Outcome of one raw-table load."""
    feed: str
    rows: int
    quarantined: int

    @property
    def failed(self) -> bool:
        return self.quarantined > 0


# ---------------------------------------------------------------- frames


def price_payloads(landing: DataFrame, require_prefix: bool = False) -> DataFrame:
    return L.payloads(landing, L.PRICE_FEED, require_prefix)


def indicator_payloads(landing: DataFrame, require_prefix: bool = False) -> DataFrame:
    return L.payloads(landing, L.INDICATOR_FEED, require_prefix)


def classified_prices(landing: DataFrame) -> DataFrame:
    return P.parse_prices(price_payloads(landing))


def classified_observations(landing: DataFrame) -> DataFrame:
    return P.parse_observations(indicator_payloads(landing))


def raw_price_rows(parsed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Raw price rows of every valid ok payload, stamped with the load time."""
    good = parsed.where((F.col("status") == "ok") & ~P.price_body_invalid(F.col("bars")))
    return (P.explode_bars(good)
            .withColumn("loaded_at", ntz_literal(as_of))
            .select(schemas.columns(schemas.STOCK_PRICES)))


def raw_indicator_rows(parsed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Raw indicator rows of every valid ok payload, '.' observations dropped."""
    good = parsed.where((F.col("status") == "ok") & ~P.observation_body_invalid(F.col("obs")))
    return (P.drop_missing(P.flatten_observations(good))
            .withColumn("loaded_at", ntz_literal(as_of))
            .select(schemas.columns(schemas.ECON_INDICATORS)))


def price_quarantine(parsed: DataFrame) -> DataFrame:
    invalid = (F.col("status") == "ok") & P.price_body_invalid(F.col("bars"))
    return _quarantine(parsed, invalid)


def indicator_quarantine(parsed: DataFrame) -> DataFrame:
    invalid = (F.col("status") == "ok") & P.observation_body_invalid(F.col("obs"))
    return _quarantine(parsed, invalid)


def _quarantine(parsed: DataFrame, invalid) -> DataFrame:
    reason = F.when(F.col("status") == "malformed", "malformed").when(invalid, "invalid")
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(QUARANTINE_COLUMNS))


# ---------------------------------------------------------------- loads


#: A load is stored under its time.
LOAD_KEY = "%Y%m%dT%H%M%S%f"
#: What a load did with each file.
FILE_COLUMNS = ["file_path", "feed", "extract_date", "entity", "status", "n_rows"]


def _file_report(parsed: DataFrame, invalid: Column, rows: Column) -> DataFrame:
    """One row per payload: its status, `invalid` for refused contents, and the raw rows it gives."""
    status = F.when((F.col("status") == "ok") & invalid, "invalid").otherwise(F.col("status"))
    given = F.when(F.col("status") == "ok", rows).otherwise(0).cast("bigint")
    return parsed.withColumn("status", status).withColumn("n_rows", given).select(FILE_COLUMNS)


def price_file_report(parsed: DataFrame) -> DataFrame:
    return _file_report(parsed, P.price_body_invalid(F.col("bars")), F.size("bars"))


def indicator_file_report(parsed: DataFrame) -> DataFrame:
    kept = F.filter("obs", lambda o: ~o["value"].eqNullSafe("."))
    return _file_report(parsed, P.observation_body_invalid(F.col("obs")), F.size(kept))


def load_raw(spark: SparkSession, rows: DataFrame, quarantine: DataFrame, feed: str,
             raw: FactTable, quarantine_path: str, keys: list[str], as_of: dt.datetime = DEFAULT_AS_OF) -> LoadResult:
    """Write quarantined payloads, then replace the raw table in full.

    Rows and missing keys are counted while they are written, so nothing is read again.  Rows without a key
    are refused: the written run then stays uncommitted and the table as it was.
    """
    refused, written = Observation(), Observation()
    quarantine.observe(refused, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(quarantine_path)

    def complete(_: DataFrame) -> None:
        missing = [c for c in keys if written.get.get(c)]
        if missing:
            raise ValueError(f"refusing to publish rows with NULL {missing}")

    counts = [F.count_if(F.col(c).isNull()).alias(c) for c in keys]
    raw.write_base(rows.observe(written, F.count(F.lit(1)).alias("rows"), *counts), key=f"{as_of:{LOAD_KEY}}",
                   validate=complete)
    return LoadResult(feed, written.get.get("rows", 0), refused.get.get("rows", 0))


def stored_loads(raw: FactTable, name: str) -> DataFrame:
    """One row per load of a raw table that is still stored: table_name, loaded_at and n_rows."""
    def rows(load: Commit) -> int:
        return raw.spark.read.schema(raw.schema).parquet(f"{raw.path}/data/{load.folder}").count()
    loads = [(name, dt.datetime.strptime(load.key, LOAD_KEY), rows(load)) for load in raw.commits()]
    return raw.spark.createDataFrame(loads, "table_name string, loaded_at timestamp_ntz, n_rows bigint")


def _parsed_once(parsed: DataFrame) -> DataFrame:
    """Keep the parsed payloads, without their text, for the load's two writes (rows and quarantine)."""
    return parsed.drop("body").persist(StorageLevel.MEMORY_AND_DISK)


def load_price_landing(spark: SparkSession, landing: DataFrame, raw: FactTable, quarantine_path: str,
                       as_of: dt.datetime = DEFAULT_AS_OF, files_path: str | None = None) -> LoadResult:
    """Load the price feed; with `files_path`, also write there what became of every file."""
    parsed = _parsed_once(P.parse_prices(price_payloads(landing, require_prefix=True)))
    try:
        if files_path:
            price_file_report(parsed).write.mode("overwrite").parquet(files_path)
        return load_raw(spark, raw_price_rows(parsed, as_of), price_quarantine(parsed),
                        L.PRICE_FEED, raw, quarantine_path, ["symbol", "date", "loaded_at"], as_of)
    finally:
        parsed.unpersist()


def load_indicator_landing(spark: SparkSession, landing: DataFrame, raw: FactTable, quarantine_path: str,
                           as_of: dt.datetime = DEFAULT_AS_OF, files_path: str | None = None) -> LoadResult:
    """Load the indicator feed; with `files_path`, also write there what became of every file."""
    parsed = _parsed_once(P.parse_observations(indicator_payloads(landing, require_prefix=True)))
    try:
        if files_path:
            indicator_file_report(parsed).write.mode("overwrite").parquet(files_path)
        return load_raw(spark, raw_indicator_rows(parsed, as_of), indicator_quarantine(parsed),
                        L.INDICATOR_FEED, raw, quarantine_path, ["series_id", "date", "loaded_at"], as_of)
    finally:
        parsed.unpersist()


def write_load_report(spark: SparkSession, result: LoadResult, path: str) -> None:
    """One row per load: rows loaded, payloads quarantined, and whether the load failed."""
    spark.createDataFrame([(result.feed, result.rows, result.quarantined, result.failed)],
                          "feed string, rows bigint, quarantined bigint, failed boolean") \
        .write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- jobs


def landing_scan(spark: SparkSession, root: str) -> DataFrame:
    return L.scan_landing(tables.price_landing(spark, root), tables.indicator_landing(spark, root))


def entity_from_path(spark: SparkSession, root: str) -> DataFrame:
    return (L.object_ids(tables.price_landing(spark, root), L.PRICE_FEED)
            .unionByName(L.object_ids(tables.indicator_landing(spark, root), L.INDICATOR_FEED)))


def classify_price_payloads(spark: SparkSession, root: str) -> DataFrame:
    return (classified_prices(tables.price_landing(spark, root))
            .select(F.col("entity").alias("symbol"), "extract_date", "status", "error"))


def classify_observation_payloads(spark: SparkSession, root: str) -> DataFrame:
    return (classified_observations(tables.indicator_landing(spark, root))
            .select(F.col("entity").alias("series_id"), "extract_date", "status", "error"))


def flatten_price_payload(spark: SparkSession, root: str) -> DataFrame:
    return P.flatten_prices(classified_prices(tables.price_landing(spark, root)))


def flatten_observation_payload(spark: SparkSession, root: str) -> DataFrame:
    return (P.flatten_observations(classified_observations(tables.indicator_landing(spark, root)))
            .select("series_id", "extract_date", "date", "value_text"))


def drop_missing_observations(spark: SparkSession, root: str) -> DataFrame:
    return P.drop_missing(P.flatten_observations(
        classified_observations(tables.indicator_landing(spark, root))))


def typed_coercion_errors(spark: SparkSession, root: str) -> DataFrame:
    return (P.price_coercion_errors(classified_prices(tables.price_landing(spark, root)))
            .unionByName(P.observation_coercion_errors(
                classified_observations(tables.indicator_landing(spark, root)))))


def metadata_symbol_mismatch(spark: SparkSession, root: str) -> DataFrame:
    parsed = classified_prices(tables.price_landing(spark, root))
    meta, sym = F.col("meta_symbol"), F.col("entity")
    return (parsed.where((F.col("status") != "malformed") & meta.isNotNull() & (meta != sym))
            .select(sym.alias("symbol"), "extract_date", meta.alias("meta_symbol"),
                    (F.lower(meta) == F.lower(sym)).alias("case_only")))


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    days = F.datediff(F.to_date("landed_at"), F.col("extract_date"))
    return (landing_scan(spark, root)
            .where(days > 0)
            .select("feed", "entity", "extract_date", "landed_at", days.cast("int").alias("days_late")))


def ingest_price_landing(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         warehouse: str | None = None) -> DataFrame:
    """Load every landed price payload into a fresh raw price table and return its rows."""
    base = warehouse or new_run_dir(spark, "ingest_prices")
    raw = FactTable(spark, f"{base}/stock_prices", schemas.STOCK_PRICES)
    result = load_price_landing(spark, tables.price_landing(spark, root), raw,
                                f"{base}/quarantine/stocks", as_of)
    write_load_report(spark, result, f"{base}/load_report/stocks")
    return raw.read()


def ingest_indicator_landing(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             warehouse: str | None = None) -> DataFrame:
    """Load every landed indicator payload into a fresh raw indicator table and return its rows."""
    base = warehouse or new_run_dir(spark, "ingest_indicators")
    raw = FactTable(spark, f"{base}/econ_indicators", schemas.ECON_INDICATORS)
    result = load_indicator_landing(spark, tables.indicator_landing(spark, root), raw,
                                    f"{base}/quarantine/econ", as_of)
    write_load_report(spark, result, f"{base}/load_report/econ")
    return raw.read()


def load_landing_folder(spark: SparkSession, landed: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        warehouse: str | None = None) -> DataFrame:
    """Replace both raw tables from a folder of landed JSON files; return one row per file.

    The row says whether the file was loaded, had nothing to load or was refused.  Refused files are
    also quarantined with their reason, and the load report marks the load failed.
    """
    base = warehouse or new_run_dir(spark, "ingest_folder")
    landing = L.read_landing_folder(spark, landed)
    for load, feed, table, schema in ((load_price_landing, L.PRICE_FEED, "stock_prices", schemas.STOCK_PRICES),
                                      (load_indicator_landing, L.INDICATOR_FEED, "econ_indicators", schemas.ECON_INDICATORS)):
        raw = FactTable(spark, f"{base}/{table}", schema)
        result = load(spark, landing, raw, f"{base}/quarantine/{feed}", as_of, f"{base}/files/{feed}")
        write_load_report(spark, result, f"{base}/load_report/{feed}")
    return spark.read.parquet(f"{base}/files/{L.PRICE_FEED}", f"{base}/files/{L.INDICATOR_FEED}").select(FILE_COLUMNS)


# ---------------------------------------------------------------- landing folder sink

#: Where a payload is stored, below the landing folder.
SLICE_PATH = "/feed=([^/]*)/extract_date=([^/]*)/entity=([^/]*)/[^/]*$"
#: The name Spark gives to the folder of an empty value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_landed(payloads: DataFrame, folder: str) -> None:
    """Store payloads partitioned by feed, extract date and entity.

    Dynamic partition overwrite replaces exactly the (feed, date, entity) slices
    present in `payloads`, so rerunning one date and entity touches nothing else.

    Nearly all the time goes into making the slices' folders, so every task makes about as many.
    Tasks take them in order: most dates then lie in one task and are moved into place as a whole.
    """
    slices = ["feed", "extract_date", "entity"]
    dated = payloads.where(F.col("extract_date").isNotNull()).select("body", *slices)
    (dated.repartitionByRange(L.file_tasks(payloads.sparkSession, dated.count()), *slices)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*slices).parquet(folder))


def _percent_decoded(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _slice_value(group: int) -> Column:
    """A value from a stored file's path: escaped once as a folder's name and once more as part of a URL."""
    value = F.regexp_extract("_metadata.file_path", SLICE_PATH, group)
    return F.nullif(_percent_decoded(_percent_decoded(value)), F.lit(NO_VALUE))


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored payload, with feed, extract date and entity taken from its path.

    Left to find the partitions itself, Spark compares them on the driver, in a time that
    grows with the square of their number.  It would also give a task only a few of the small files.
    """
    files = spark.read.schema("body string").option("recursiveFileLookup", "true").parquet(folder)
    stored = files.select(_slice_value(1).alias("feed"), _slice_value(2).cast("date").alias("extract_date"),
                          _slice_value(3).alias("entity"), "body")
    return stored.coalesce(L.file_tasks(spark, len(files.inputFiles())))


def land_payloads(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_run_dir(spark, "landed")
    write_landed(landing_scan(spark, root), folder)
    return read_landed(spark, folder)


# ---------------------------------------------------------------- ingest report


def landed_statuses(price_landing: DataFrame, indicator_landing: DataFrame) -> DataFrame:
    """feed, extract_date, entity, status for every counted object of both feeds."""
    cols = ["feed", "extract_date", "entity", "status"]
    return (P.parse_prices(price_payloads(price_landing)).select(cols)
            .unionByName(P.parse_observations(indicator_payloads(indicator_landing)).select(cols)))


def status_report(statuses: DataFrame, universe: DataFrame) -> DataFrame:
    """Per feed, extract date and status: how many entities, and which (sorted).

    Configured entities without an object on a date that has landings are
    'missing'.  Each date's landed entities are taken from its feed's list of
    configured ones, so only what is missing becomes a row.  Objects whose path
    has no valid date are one group with a NULL date.
    """
    configured = universe.groupBy("feed").agg(F.collect_set("entity_id").alias("_configured"))
    landed = statuses.groupBy("feed", "extract_date").agg(F.collect_set("entity").alias("_landed"))
    missing = (landed.join(configured, "feed")
               .select("feed", "extract_date",
                       F.explode(F.array_except("_configured", "_landed")).alias("entity"),
                       F.lit("missing").alias("status")))
    return (statuses.select("feed", "extract_date", "entity", "status").unionByName(missing)
            .groupBy("feed", "extract_date", "status")
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("entity")).alias("entities")))


def ingest_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the status report and the (feed, extract date) runs it marks failed; return the report.

    Good payloads load regardless; a date on which any configured or landed entity
    is not ok is listed under `failed_runs`.
    """
    folder = folder or new_run_dir(spark, "ingest_report")
    report = status_report(
        landed_statuses(tables.price_landing(spark, root), tables.indicator_landing(spark, root)),
        tables.tracked_universe(spark, root))
    report.write.mode("overwrite").parquet(f"{folder}/report")
    written = spark.read.parquet(f"{folder}/report")
    failed_dates(written).write.mode("overwrite").parquet(f"{folder}/failed_runs")
    return written


def failed_dates(report: DataFrame) -> DataFrame:
    """(feed, extract_date) pairs where some entity is not ok: such a run is marked failed."""
    return report.where(F.col("status") != "ok").select("feed", "extract_date").distinct()
