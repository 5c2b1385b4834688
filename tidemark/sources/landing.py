"""Landed payloads: one row per object of a feed, with ids taken from the path.

Two physical sources give the same payload shape `(feed, extract_date, entity,
body, landed_at)`: a landing table of (file_path, body, landed_at), and a folder
of raw JSON files, each read whole as one row.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.paths import extract_date_from_path, is_json_path, json_entity

PRICE_FEED = "stocks"
INDICATOR_FEED = "econ"


def object_ids(landing: DataFrame, feed: str) -> DataFrame:
    """Every landed object with feed, extract date, JSON flag and entity from its path."""
    path = F.col("file_path")
    return landing.select(
        "file_path",
        F.lit(feed).alias("feed"),
        extract_date_from_path(path).alias("extract_date"),
        is_json_path(path).alias("is_json"),
        json_entity(path).alias("entity"),
    )


def payloads(landing: DataFrame, feed: str, require_prefix: bool = False) -> DataFrame:
    """The counted objects of a feed: `.json` paths (exact case), optionally under raw/<feed>/."""
    path = F.col("file_path")
    cond = is_json_path(path)
    if require_prefix:
        cond = cond & path.startswith(f"raw/{feed}/")
    return landing.where(cond).select(
        F.lit(feed).alias("feed"),
        extract_date_from_path(path).alias("extract_date"),
        json_entity(path).alias("entity"),
        "file_path",
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
        "landed_at",
    )


def scan_landing(price_landing: DataFrame, indicator_landing: DataFrame) -> DataFrame:
    """Both feeds' counted payloads in one frame (a narrow union: no shuffle)."""
    cols = ["feed", "extract_date", "entity", "body", "landed_at"]
    return (payloads(price_landing, PRICE_FEED).select(cols)
            .unionByName(payloads(indicator_landing, INDICATOR_FEED).select(cols)))


def _qualified(spark: SparkSession, folder: str) -> str:
    """A folder's full path with its scheme, as Spark reports the paths of files in it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


#: Landed files that one task reads or writes.  Each task also reports to the driver, so few files a task would add up.
TASK_FILES = 500


def file_tasks(spark: SparkSession, files: int) -> int:
    """The number of tasks for so many landed files."""
    return max(spark.sparkContext.defaultParallelism, files // TASK_FILES)


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """A landing folder of raw `.json` objects as a landing table (file_path, body, landed_at).

    `file_path` is the path below `root`, so `raw/<feed>/<date>/<entity>.json` keeps its
    meaning wherever the folder lies.  Spark reads no row from an empty file, so those are taken from
    the listing, which it keeps on the driver: they have an empty body and no `landed_at`.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.json").load(root))
    names = [unquote(name).replace(":///", ":/", 1) for name in files.inputFiles()]  # as in the column `path`
    files = files.coalesce(file_tasks(spark, len(names)))
    listed = spark.createDataFrame([(name,) for name in names], "path string")
    empty = listed.join(files.select("path"), "path", "left_anti")
    start = len(_qualified(spark, root).rstrip("/")) + 2
    read = files.select("path", F.col("content").cast("string").alias("body"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"))
    return (read.unionByName(empty.withColumn("body", F.lit("")), allowMissingColumns=True)
            .select(F.substring("path", start, 1 << 30).alias("file_path"), "body", "landed_at"))
