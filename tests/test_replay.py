"""The one-job replay of scheduled runs equals running the scheduled rule once per extract date."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidemark import schemas
from tidemark.operators.incremental import first_run_rows
from tidemark.plans import incremental as I
from tidemark.operators import incremental as inc_ops
from tidemark.sources.fact_store import FactTable


def raw_prices(spark):
    """Weekday bars of three symbols, each extract repeating the last 12 bars, with
    revisions, an undated batch, a late-loaded extract and a symbol that starts late."""
    rnd = random.Random(7)
    start = dt.date(2026, 3, 2)
    days = [start + dt.timedelta(days=i) for i in range(90) if (start + dt.timedelta(days=i)).weekday() < 5]
    rows = []
    extracts = days[30::6]
    for k, ex in enumerate(extracts):
        for sym in ("AAA", "BBB") + (("CCC",) if k >= 4 else ()):
            history = [d for d in days if d <= ex]
            window = history if (sym == "CCC" and k == 4) else history[-12:]
            for d in window:
                px = Decimal(100 + days.index(d)) + Decimal(rnd.randint(0, 3)) / 4
                load = dt.datetime.combine(ex, dt.time(18)) + (dt.timedelta(days=5) if k == 2 else dt.timedelta())
                rows.append((sym, d, px, px + 1, px - 1, px, 1000 + k, load, ex))
    for d in days[:20]:
        rows.append(("AAA", d, Decimal(90), Decimal(91), Decimal(89), Decimal(90), 5,
                     dt.datetime(2026, 3, 1), None))
    return spark.createDataFrame(rows, schemas.STOCK_PRICES), extracts


def test_replay_equals_run_by_run(spark, tmp_path):
    raw, extracts = raw_prices(spark)
    spec = I.PRICES
    deltas = inc_ops.replay_scheduled(
        raw, inc_ops.run_marks(raw, "date"), "date", spec.lookback_days,
        lambda df: spec.stage(df, group=["run"]), spec.date_col,
        lambda df: spec.metrics(df, group=["run"])).drop("run")
    table = FactTable(spark, str(tmp_path / "loop"), spec.schema)
    for ex in extracts:
        I.extend(table, spec.stage(first_run_rows(raw, ex)), spec)
    cols = schemas.columns(spec.schema)
    assert rows_of(deltas.select(cols)) == rows_of(table.read())
    # late rows exist, so the replayed table differs from a full rebuild
    full = spec.metrics(spec.stage(raw))
    assert full.count() > table.read().count()
    assert deltas.groupBy("symbol", "trade_date").count().where(F.col("count") > 1).count() == 0


def test_tasks_of_a_replay_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(inc_ops, "TASK_ROWS", 50)
    raw, _ = raw_prices(spark)
    spec, staged = I.PRICES, []

    def stage(df):
        staged.append(df)
        return spec.stage(df, group=["run"])

    def replay(entity):
        return inc_ops.replay_scheduled(raw, inc_ops.run_marks(raw, "date"), "date", spec.lookback_days, stage,
                                        spec.date_col, lambda df: spec.metrics(df, group=["run"]), entity)

    assert rows_of(replay("symbol")) == rows_of(replay(None))
    tasks = staged[0].groupBy(F.spark_partition_id()).agg(F.count_distinct("symbol", "date", "extract_date").alias("n"))
    assert tasks.count() > raw.count() / 100 and tasks.agg(F.max("n")).first()[0] < raw.count() / 2
