"""The calendar dimension: one row per day from a start date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import day_name, day_of_week, month_name

DEFAULT_START = dt.date(2020, 1, 1)
DEFAULT_DAYS = 3650


def dim_time(spark: SparkSession, start: dt.date = DEFAULT_START,
             days: int = DEFAULT_DAYS) -> DataFrame:
    """`days` consecutive dates from `start` with their parts, names and weekend flags.

    Holidays are not known: every weekday counts as a trading day.
    """
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("date_day"))
    dow = day_of_week(F.col("date_day"))
    return base.select(
        "date_day",
        F.year("date_day").alias("date_year"),
        F.month("date_day").alias("date_month"),
        F.dayofmonth("date_day").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.quarter("date_day").alias("date_quarter"),
        day_name(F.col("date_day")).alias("day_name"),
        month_name(F.col("date_day")).alias("month_name"),
        dow.isin(0, 6).alias("is_weekend"),
        (~dow.isin(0, 6)).alias("is_trading_day"),
    )
