"""Analytics over the facts that the warehouse's consumers ask for most.

* Close-to-close returns: the fact's own return is open-to-close (intraday);
  performance and risk figures use the move from the previous bar's close.
* Year-over-year change of indicator readings: each reading against the
  series' latest reading dated one year earlier or before, found with an
  as-of join (irregular series have no reading exactly a year back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.numeric import pct_change
from tidemark.operators.joins import asof_latest
from tidemark.plans import models
from tidemark.sources import tables


def close_to_close(staged: DataFrame) -> DataFrame:
    """Per staged bar: the previous bar's close and the return from it, in percent (4 places)."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = F.lag("close_price").over(w)
    with_prev = staged.select("symbol", "trade_date", "close_price", prev.alias("prev_close"))
    return with_prev.withColumn(
        "return_pct", pct_change(F.col("close_price"), F.col("prev_close"), T.DecimalType(22, 4)))


def close_to_close_returns(spark: SparkSession, root: str) -> DataFrame:
    return close_to_close(models.stg_stock_prices(tables.stock_prices(spark, root)))


def year_over_year(staged: DataFrame, months: int = 12) -> DataFrame:
    """Each reading with the series' latest reading on or before the same date `months` earlier."""
    readings = staged.select("series_id", "observation_date", "observation_value")
    probes = readings.withColumn("_year_ago", F.add_months("observation_date", -months))
    joined = asof_latest(probes, readings, "series_id", "_year_ago", "observation_date",
                         ["observation_value"])
    return joined.select(
        "series_id", "observation_date", "observation_value",
        F.col("asof_date").alias("prior_date"),
        F.col("asof_observation_value").alias("prior_value"),
        pct_change(F.col("observation_value"), F.col("asof_observation_value"),
                   T.DecimalType(28, 4)).alias("yoy_change_pct"))


def indicator_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    return year_over_year(models.stg_econ_indicators(tables.econ_indicators(spark, root)))
