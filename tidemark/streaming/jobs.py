"""Streaming jobs over landed objects and raw rows.

Sources are file streams: each new parquet file under a folder is new input,
and Spark's checkpoint (offsets and commit log) guarantees every file is
processed once across restarts.  Sinks are written in `foreachBatch`, each
batch into its own folder with overwrite, so a batch replayed after a failure
replaces its own earlier attempt instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.operators import payloads as P
from tidemark.operators.dedup import latest_per_key, stage_stock_prices
from tidemark.plans import ingest
from tidemark.plans.incremental import PRICES, READINGS, FactSpec
from tidemark.session import new_run_dir
from tidemark.sources import landing as L
from tidemark.sources import tables
from tidemark.streaming.keyed import KeyedTable


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet",
                max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """A table of the input folder read as a file stream, whether it is one file or a folder.

    A folder `<root>/<name>.parquet/` streams its part files as they arrive; a
    single file `<root>/<name>.parquet` is picked out of `root` by name.
    """
    path = tables.table_path(root, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return file_stream(spark, path, schema, "*.parquet", max_files)
    return file_stream(spark, root, schema, f"{name}.parquet", max_files)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop (restartable)."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id:010d}"


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    return spark.read.schema(full).parquet(path).select(schemas.columns(schema))


# ---------------------------------------------------------------- landing ingestion


def ingest_landing_stream(spark: SparkSession, stream: DataFrame, feed: str, sink: str,
                          quarantine: str, checkpoint: str) -> None:
    """Append each batch's typed rows to the raw table folder; quarantine bad payloads."""
    price = feed == L.PRICE_FEED

    def handle(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now().replace(microsecond=0)
        payloads = L.payloads(batch, feed, require_prefix=True)
        parsed = (P.parse_prices if price else P.parse_observations)(payloads).drop("body").persist()
        rows = (ingest.raw_price_rows if price else ingest.raw_indicator_rows)(parsed, now)
        bad = (ingest.price_quarantine if price else ingest.indicator_quarantine)(parsed)
        bad.write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id))
        rows.write.mode("overwrite").parquet(_batch_folder(sink, batch_id))
        parsed.unpersist()

    run_until_caught_up(stream, handle, checkpoint)


def _stream_ingest(spark: SparkSession, root: str, table: str, feed: str, schema: T.StructType,
                   folder: str | None, max_files: int | None) -> DataFrame:
    run = folder or new_run_dir(spark, f"stream_{table}")
    src = table_stream(spark, root, table, schemas.LANDING, max_files)
    ingest_landing_stream(spark, src, feed, f"{run}/raw", f"{run}/quarantine", f"{run}/_checkpoint")
    return read_batches(spark, f"{run}/raw", schema)


def stream_price_landing(spark: SparkSession, root: str, folder: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    return _stream_ingest(spark, root, "price_landing", L.PRICE_FEED, schemas.STOCK_PRICES,
                          folder, max_files)


def stream_indicator_landing(spark: SparkSession, root: str, folder: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    return _stream_ingest(spark, root, "indicator_landing", L.INDICATOR_FEED,
                          schemas.ECON_INDICATORS, folder, max_files)


# ---------------------------------------------------------------- keyed latest rows and facts


def latest_table(spark: SparkSession, path: str, spec: FactSpec, buckets: int = 64) -> KeyedTable:
    """Latest raw row per (entity, date), raw-shaped: extract_date is kept because it orders revisions.

    `buckets` fixes the table's hash layout for its lifetime; size it so that one
    bucket (what a batch touching one entity rewrites) stays a few hundred MB.
    """
    return KeyedTable(spark, path, spec.raw_schema, spec.entity, buckets)


def maintain_latest(spark: SparkSession, stream: DataFrame, state: KeyedTable, spec: FactSpec,
                    checkpoint: str, fact: KeyedTable | None = None) -> None:
    """Upsert each batch into the latest-row table; optionally refresh the fact of touched entities.

    The fact of an entity depends on all of its staged rows (lags and row windows), so the
    entities a batch touches are recomputed from their merged staged history and replace
    their old fact rows; other entities' rows are not recomputed.
    """
    keys = [spec.entity, spec.raw_date]

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = f"batch{batch_id}"
        buckets = state.upsert(batch, lambda rows: latest_per_key(rows, keys, spec.order), run)
        if fact is None or not buckets:
            return
        touched = batch.select(spec.entity).distinct()
        recomputed = spec.metrics(spec.stage(
            state.read(buckets).join(touched, spec.entity, "left_semi")))
        kept = fact.read(buckets).join(touched, spec.entity, "left_anti")
        fact.replace(kept.unionByName(recomputed), run)

    run_until_caught_up(stream, handle, checkpoint)


def _stream_fact(spark: SparkSession, root: str, spec: FactSpec, table: str, folder: str | None,
                 max_files: int | None, buckets: int = 64) -> DataFrame:
    run = folder or new_run_dir(spark, f"stream_{spec.name}")
    state = latest_table(spark, f"{run}/latest", spec, buckets)
    fact = KeyedTable(spark, f"{run}/{spec.name}", spec.schema, spec.entity, buckets)
    src = table_stream(spark, root, table, spec.raw_schema, max_files)
    maintain_latest(spark, src, state, spec, f"{run}/_checkpoint", fact)
    return fact.read()


def stream_latest_price_per_key(spark: SparkSession, root: str, folder: str | None = None,
                                max_files: int | None = None, buckets: int = 64) -> DataFrame:
    run = folder or new_run_dir(spark, "stream_latest_prices")
    state = latest_table(spark, f"{run}/latest", PRICES, buckets)
    src = table_stream(spark, root, "stock_prices", schemas.STOCK_PRICES, max_files)
    maintain_latest(spark, src, state, PRICES, f"{run}/_checkpoint")
    return stage_stock_prices(state.read())


def stream_fct_daily_prices(spark: SparkSession, root: str, folder: str | None = None,
                            max_files: int | None = None, buckets: int = 64) -> DataFrame:
    return _stream_fact(spark, root, PRICES, "stock_prices", folder, max_files, buckets)


def stream_fct_econ_readings(spark: SparkSession, root: str, folder: str | None = None,
                             max_files: int | None = None, buckets: int = 64) -> DataFrame:
    return _stream_fact(spark, root, READINGS, "econ_indicators", folder, max_files, buckets)


# ---------------------------------------------------------------- ingest report


REPORT_SCHEMA = "status string, n bigint, entities array<string>, feed string, extract_date date"


def maintain_ingest_report(spark: SparkSession, prices: DataFrame, indicators: DataFrame,
                           universe: DataFrame, path: str, checkpoint: str) -> None:
    """Keep the per-(feed, extract date) status report current as objects land.

    Spark's state holds the entities that landed on each date.  A batch gets back the dates that it
    touched, each with all its entities so far, and replaces just those partitions of the report, so
    its cost doesn't grow with the batches before it.
    """
    landed = (ingest.landed_statuses(prices, indicators).groupBy("feed", "extract_date")
              .agg(F.collect_list(F.struct("entity", "status")).alias("landed")))

    def handle(batch: DataFrame, _: int) -> None:
        batch.persist()  # the report reads it twice, and the state should be updated once
        try:
            report = ingest.status_report(batch.select("feed", "extract_date", F.inline("landed")), universe)
            (report.select("status", "n", "entities", "feed", "extract_date")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("feed", "extract_date").parquet(f"{path}/report"))
        finally:
            batch.unpersist()

    run_until_caught_up(landed, handle, checkpoint, "update")


def stream_ingest_report(spark: SparkSession, root: str, folder: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    run = folder or new_run_dir(spark, "stream_ingest_report")
    prices = table_stream(spark, root, "price_landing", schemas.LANDING, max_files)
    indicators = table_stream(spark, root, "indicator_landing", schemas.LANDING, max_files)
    maintain_ingest_report(spark, prices, indicators, tables.tracked_universe(spark, root), run,
                           f"{run}/_checkpoint")
    return (spark.read.schema(REPORT_SCHEMA).parquet(f"{run}/report")
            .select("feed", "extract_date", "status", "n", "entities"))
