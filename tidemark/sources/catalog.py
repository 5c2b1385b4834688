"""Names in the catalog under which analysts read the warehouse.

A stored table keeps each run in a folder of its own.  Its name is an external table whose
location is moved to the visible folders after every commit, in one step.  So a name always shows
the rows of the last finished run, and one that stops halfway changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tidemark import schemas

#: The namespaces of the raw tables and of everything built from them.
RAW, MODELS = "staging", "analytics"
RAW_TABLES = {"stock_prices": schemas.STOCK_PRICES, "econ_indicators": schemas.ECON_INDICATORS}


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION {_text(location)}")


def create_raw_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the namespace and both typed raw tables (parquet at `location/<table>`) if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in RAW_TABLES.items():
        _create(spark, f"`{database}`.`{name}`", schema, f"{location.rstrip('/')}/{name}")
    return [f"{database}.{name}" for name in RAW_TABLES]


def point_to(spark: SparkSession, name: str, schema: T.StructType, root: str, folders: Sequence[str]) -> None:
    """Let the table `name` read exactly these folders below `root`; create it when absent."""
    location = f"{root}/{folders[0]}" if len(folders) == 1 else f"{root}/{{{','.join(folders)}}}"
    _create(spark, name, schema, location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_text(location)}")


def create_latest_view(spark: SparkSession, name: str, table: str, keys: Sequence[str], order: Sequence[str],
                       columns: dict[str, str]) -> None:
    """A lasting view of the latest row per key; `columns` maps the table's names to the view's."""
    place = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in order)})"
    chosen = ", ".join(f"{old} AS {new}" for old, new in columns.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {chosen} "
              f"FROM (SELECT *, {place} AS _place FROM {table}) WHERE _place = 1")
