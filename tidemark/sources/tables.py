"""Read the warehouse's input tables with their declared schemas.

Each table is one parquet dataset `<root>/<name>.parquet`.  Columns are selected
and cast to the declared types, so later projections prune the scan and
filters reach it as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas

DECLARED = {
    "price_landing": schemas.LANDING,
    "indicator_landing": schemas.LANDING,
    "stock_prices": schemas.STOCK_PRICES,
    "stock_splits": schemas.STOCK_SPLITS,
    "econ_indicators": schemas.ECON_INDICATORS,
    "companies": schemas.COMPANIES,
    "company_seed_runs": schemas.COMPANY_SEED_RUNS,
    "tracked_universe": schemas.TRACKED_UNIVERSE,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project to exactly the schema's columns and types (no-op casts vanish in the plan)."""
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    schema = DECLARED.get(name)
    return conform(df, schema) if schema is not None else df


def stock_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_prices")


def stock_splits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_splits")


def econ_indicators(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "econ_indicators")


def companies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "companies")


def company_seed_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "company_seed_runs")


def tracked_universe(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracked_universe")


def price_landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_landing")


def indicator_landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "indicator_landing")
