"""The warehouse's models: staging views and the two fact tables.

Model builders take DataFrames; the `build_*` jobs read the raw tables from a
root folder, publish or write the model, and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.operators.dedup import stage_econ_indicators, stage_stock_prices
from tidemark.operators.series import price_metrics, reading_metrics
from tidemark.session import new_run_dir
from tidemark.sources import tables
from tidemark.sources.fact_store import FactTable


def stg_stock_prices(raw: DataFrame) -> DataFrame:
    return stage_stock_prices(raw)


def stg_econ_indicators(raw: DataFrame) -> DataFrame:
    return stage_econ_indicators(raw)


def fct_daily_prices(staged: DataFrame) -> DataFrame:
    return price_metrics(staged)


def fct_econ_readings(staged: DataFrame) -> DataFrame:
    return reading_metrics(staged)


def materialize(table: FactTable, df: DataFrame) -> DataFrame:
    """Write the table in full when it does not exist yet, and return it as stored."""
    if not table.exists():
        table.write_base(df, key="full")
    return table.read()


def build_stg_stock_prices(spark: SparkSession, root: str) -> DataFrame:
    staged = stg_stock_prices(tables.stock_prices(spark, root))
    staged.createOrReplaceTempView("stg_stock_prices")
    return staged


def build_stg_econ_indicators(spark: SparkSession, root: str) -> DataFrame:
    staged = stg_econ_indicators(tables.econ_indicators(spark, root))
    staged.createOrReplaceTempView("stg_econ_indicators")
    return staged


def build_fct_daily_prices(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Price fact over the staged bars, written in full to `target` when absent."""
    fact = fct_daily_prices(stg_stock_prices(tables.stock_prices(spark, root)))
    path = target or new_run_dir(spark, "fct_daily_prices")
    return materialize(FactTable(spark, path, schemas.FCT_DAILY_PRICES, "trade_date"), fact)


def build_fct_econ_readings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Indicator fact over the staged readings, written in full to `target` when absent."""
    fact = fct_econ_readings(stg_econ_indicators(tables.econ_indicators(spark, root)))
    path = target or new_run_dir(spark, "fct_econ_readings")
    return materialize(FactTable(spark, path, schemas.FCT_ECON_READINGS, "observation_date", 10), fact)
