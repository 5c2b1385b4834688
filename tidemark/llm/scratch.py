"""Intermediate results as tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_run_dir

Batch = TypeVar("Batch")


def freed(batches: Iterator[Batch]) -> Iterator[Batch]:
    """The batches of a Python task; at its end Arrow's spare memory goes back to the system.

    Spark reuses its Python workers, so what each job leaves in the pool would add up.
    """
    yield from batches
    pa.default_memory_pool().release_unused()


def written(df: DataFrame, label: str) -> str:
    """Write `df` as Parquet into a new folder under the shared one; the folder's path."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and read it back.

    This cuts the lineage, so a lost executor costs only its own tasks, and it
    gives the planner the table's true size, so a later join broadcasts it
    exactly when it is small.
    """
    return df.sparkSession.read.schema(df.schema).parquet(written(df, label))


#: Rows of a few numbers each that every executor can hold.
MOST_SHIPPED = 4_000_000


def shipped(ids: DataFrame) -> DataFrame:
    """A stored table of ids, broadcast if its row count allows it, else joined by a shuffle.

    It spares a join on ids from moving all texts.  The count comes from the file footers.
    """
    return F.broadcast(ids) if ids.count() <= MOST_SHIPPED else ids
