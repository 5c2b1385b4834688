"""Facts kept by scheduled runs, repairs and streams equal those built in one go."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidemark import schemas
from tidemark.operators import incremental as inc
from tidemark.plans import company, incremental
from tidemark.plans.incremental import PRICES, READINGS, extend, first_run_table, repair, replay_incremental_readings
from tidemark.sources.fact_store import FactTable
from tidemark.streaming import jobs
from tidemark.streaming.keyed import KeyedTable

START = dt.date(2025, 1, 6)


def weekly_bars(spark, n):
    rows = [("AAA", START + dt.timedelta(weeks=i), Decimal(10 + i * i % 7), Decimal(20), Decimal(5),
             Decimal(11 + i * i % 5), i, dt.datetime(2026, 1, 1), START + dt.timedelta(weeks=i)) for i in range(n)]
    return spark.createDataFrame(rows, schemas.STOCK_PRICES)


def monthly_readings(spark, n):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(n)]
    # the second series is ahead, so a lookback from its last date misses the first one's last reading
    rows = [(series, m + dt.timedelta(days=late), Decimal(i * i % 11), dt.datetime(2026, 1, 1), m)
            for i, m in enumerate(months) for series, late in (("S1", 0), ("S2", 14))]
    return spark.createDataFrame(rows, schemas.ECON_INDICATORS)


@pytest.mark.parametrize("spec,raw", [(PRICES, weekly_bars), (READINGS, monthly_readings)])
def test_repair_mends_what_a_short_lookback_left(spark, tmp_path, spec, raw):
    table = spec.table(spark, str(tmp_path / "fact"))
    extend(table, spec.stage(raw(spark, 26)), spec)
    staged = spec.stage(raw(spark, 40))
    extend(table, staged, spec)
    full = rows_of(spec.metrics(staged))
    assert rows_of(table.read()) != full
    repair(table, staged, spec)
    assert rows_of(table.read()) == full
    assert repair(table, staged, spec).count() == 0


def test_runs_that_do_not_move_the_mark_are_left_out(spark):
    day = [START + dt.timedelta(days=i) for i in range(5)]
    at = dt.datetime(2026, 1, 1)
    # (date, extract date): the second and third extracts bring no later date
    rows = [("S1", d, Decimal(1), at, e) for d, e in
            [(day[2], day[0]), (day[1], day[1]), (day[2], day[2]), (day[3], day[3]), (day[0], None)]]
    runs = inc.run_marks(spark.createDataFrame(rows, schemas.ECON_INDICATORS)).orderBy("run_extract").collect()
    assert [(r.run, r.adds) for r in runs] == [(1, True), (2, False), (2, False), (2, True)]


def test_replayed_readings_equal_run_by_run(spark, tmp_path):
    raw = monthly_readings(spark, 8)
    raw.write.parquet(str(tmp_path / "econ_indicators.parquet"))
    for (extract,) in raw.select("extract_date").distinct().orderBy("extract_date").collect():
        table = first_run_table(spark, str(tmp_path), READINGS, extract, str(tmp_path / "loop"))
    assert rows_of(replay_incremental_readings(spark, str(tmp_path))) == rows_of(table.read())


@pytest.mark.parametrize("stopped", ["latest", "fct_daily_prices"])
def test_a_batch_stopped_before_its_commit_loses_nothing(spark, tmp_path, monkeypatch, stopped):
    bars = weekly_bars(spark, 30)
    for part in (bars.where("volume % 2 = 0"), bars.where("volume % 2 = 1")):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "stock_prices.parquet"))

    def stop(written):
        raise RuntimeError(f"stopped after writing {written.count()} rows")

    def patch(table, rows, key):
        return table._write(rows, "patch", key, stop if table.path.endswith(stopped) else None)

    def run():
        return jobs.stream_fct_daily_prices(spark, str(tmp_path), str(tmp_path / "run"), max_files=1, buckets=4)

    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "patch", patch)
        with pytest.raises(StreamingQueryException, match="stopped after writing"):
            run()
    assert rows_of(run()) == rows_of(PRICES.metrics(PRICES.stage(bars)))
    latest = jobs.latest_table(spark, str(tmp_path / "run" / "latest"), PRICES, 4)
    assert rows_of(latest.read()) == rows_of(bars)


def test_stored_company_history_keeps_what_one_refresh_saw(spark, tmp_path):
    history = FactTable(spark, str(tmp_path / "snap"), schemas.SNAP_COMPANY)
    days = [dt.datetime(2026, 1, d, 18) for d in (1, 2, 3, 4)]
    for at, sector in zip(days, ("Energy", "Tech", "Energy", "Energy"), strict=True):
        seed = spark.createDataFrame([("AAA", "A", sector, None, None), ("BBB", "B", None, None, None)],
                                     schemas.COMPANIES)
        company.extend_history(history, seed, at)
    versions = history.read().orderBy("symbol", "valid_from").collect()
    assert [(r.symbol, r.sector, r.valid_from, r.valid_to) for r in versions] == [
        ("AAA", "Energy", days[0], days[1]), ("AAA", "Tech", days[1], days[2]), ("AAA", "Energy", days[2], None),
        ("BBB", None, days[0], None)]


def test_an_undated_bar_does_not_move_the_first_runs_mark(spark, tmp_path):
    cut = START + dt.timedelta(weeks=9)
    raw = weekly_bars(spark, 12)  # two bars come with later extracts, and one with none
    late = raw.where(F.col("date") == F.lit(START + dt.timedelta(weeks=11)))
    raw = raw.unionByName(late.withColumns({"extract_date": F.lit(None).cast("date"), "date": F.date_add("date", 7)}))
    raw.write.parquet(str(tmp_path / "stock_prices.parquet"))
    weekly = monthly_readings(spark, 3)
    weekly.write.parquet(str(tmp_path / "econ_indicators.parquet"))
    marks = {r.fact: r.mark for r in incremental.high_water_mark(spark, str(tmp_path), cut).collect()}
    assert marks["fct_daily_prices"] == cut
    fact = incremental.fct_daily_prices_incremental(spark, str(tmp_path), cut)
    assert fact.count() == 13
    assert incremental.late_rows_dropped(spark, str(tmp_path), cut).count() == 0


def test_repair_computes_only_what_a_change_reaches(spark):
    staged = PRICES.stage(weekly_bars(spark, 200))
    fact = PRICES.metrics(staged)
    day = START + dt.timedelta(weeks=100)
    revised = staged.withColumn("close_price", F.when(F.col("trade_date") == F.lit(day), 500).otherwise(F.col("close_price"))
                                .cast("decimal(12,4)"))
    seen = []

    def metrics(rows, carry):
        seen.append(rows.count())
        return PRICES.metrics(rows, carry=carry)

    delta = inc.repair_delta(revised, fact, PRICES.keys, metrics, PRICES.inputs, PRICES.reach)
    assert rows_of(delta) == rows_of(PRICES.metrics(revised).exceptAll(fact)) and delta.count() == 20
    assert seen == [39]  # the revised bar, the 19 after it and the 19 before
