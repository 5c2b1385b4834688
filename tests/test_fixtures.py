"""Hand-built cases with known answers for the models' rules."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import calendar, scd2
from tidemark.operators.incremental import scheduled_delta
from tidemark.operators.dedup import stage_econ_indicators, stage_stock_prices
from tidemark.operators.series import price_metrics, reading_metrics


def d(s):
    return dt.date.fromisoformat(s)


def ts(s):
    return dt.datetime.fromisoformat(s)


def price_rows(spark, rows):
    """(symbol, date, open, close, loaded_at) with high/low/volume passed through."""
    data = [(sym, d(day), D(o), D(c) + 1, D(o) - 1, D(c), 100, ts(la), None)
            for sym, day, o, c, la in rows]
    return spark.createDataFrame(data, schemas.STOCK_PRICES)


def test_price_metrics_rounding_and_zero_open(spark):
    raw = price_rows(spark, [
        ("AAA", "2026-05-01", "100", "101", "2026-05-01 10:00:00"),   # earlier load, dropped
        ("AAA", "2026-05-01", "100", "102", "2026-05-01 18:00:00"),
        ("AAA", "2026-05-04", "102", "101", "2026-05-04 18:00:00"),
        ("AAA", "2026-05-05", "0", "104", "2026-05-05 18:00:00"),
        ("AAA", "2026-05-06", "104", "105.5", "2026-05-06 18:00:00"),
        ("AAA", "2026-05-07", "105.5", "103", "2026-05-07 18:00:00"),
        ("AAA", "2026-05-08", "103", "107.25", "2026-05-08 18:00:00"),
        ("BBB", "2026-05-01", "80", "80.001", "2026-05-01 18:00:00"),
        ("BBB", "2026-05-04", "80", "79.999", "2026-05-04 18:00:00"),
    ])
    got = {(r.symbol, r.trade_date.isoformat()[5:]): r
           for r in price_metrics(stage_stock_prices(raw)).collect()}
    exp = {
        ("AAA", "05-01"): ("2", "2", None, "102", "102"),
        ("AAA", "05-04"): ("-1", "-0.9804", "-1", "101.5", "101.5"),
        ("AAA", "05-05"): ("104", None, "3", "102.3333", "102.3333"),
        ("AAA", "05-06"): ("1.5", "1.4423", "1.5", "103.125", "103.125"),
        ("AAA", "05-07"): ("-2.5", "-2.3697", "-2.5", "103.1", "103.1"),
        ("AAA", "05-08"): ("4.25", "4.1262", "4.25", "104.15", "103.7917"),
        ("BBB", "05-01"): ("0.001", "0.0013", None, "80.001", "80.001"),
        ("BBB", "05-04"): ("-0.001", "-0.0013", "-0.002", "80", "80"),
    }
    assert set(got) == set(exp)
    for k, (chg, ret, prev, ma5, ma20) in exp.items():
        r = got[k]
        assert r.daily_change == D(chg)
        assert r.daily_return_pct == (None if ret is None else D(ret))
        assert r.price_change_from_prev == (None if prev is None else D(prev))
        assert r.moving_avg_5d == D(ma5) and r.moving_avg_20d == D(ma20)


def reading_rows(spark, rows):
    return spark.createDataFrame(
        [(sid, d(day), None if v is None else D(v), ts(day + " 18:00:00"), None)
         for sid, day, v in rows], schemas.ECON_INDICATORS)


READINGS = [("MONTHLY", "2026-03-01", "4"), ("MONTHLY", "2026-04-01", "4.2"),
            ("SPREAD", "2026-05-01", "-0.5"), ("SPREAD", "2026-05-04", "-0.25"),
            ("SPREAD", "2026-05-05", "0"), ("SPREAD", "2026-05-07", "0.1")]


def test_reading_metrics_signs_and_zero_base(spark):
    got = {(r.series_id, r.observation_date.isoformat()): r
           for r in reading_metrics(stage_econ_indicators(reading_rows(spark, READINGS))).collect()}
    exp = {("MONTHLY", "2026-03-01"): (None, None, None), ("MONTHLY", "2026-04-01"): ("4", "0.2", "5"),
           ("SPREAD", "2026-05-01"): (None, None, None), ("SPREAD", "2026-05-04"): ("-0.5", "0.25", "-50"),
           ("SPREAD", "2026-05-05"): ("-0.25", "0.25", "-100"), ("SPREAD", "2026-05-07"): ("0", "0.1", None)}
    for k, vals in exp.items():
        r = got[k]
        assert (r.prev_value, r.change_from_prev, r.pct_change_from_prev) == tuple(
            None if v is None else D(v) for v in vals)


def test_second_incremental_run_keeps_the_scheduled_rule(spark):
    target = reading_metrics(stage_econ_indicators(reading_rows(spark, READINGS)))
    mark = target.agg(F.max("observation_date")).first()[0]
    assert mark == d("2026-05-07")
    later = READINGS + [("SPREAD", "2026-05-08", "0.15"), ("MONTHLY", "2026-05-01", "4.1"),
                        ("MONTHLY", "2026-06-01", "4.3"), ("QUARTERLY", "2026-01-01", "100"),
                        ("QUARTERLY", "2026-07-01", "103")]
    staged = stage_econ_indicators(reading_rows(spark, later))
    delta = {(r.series_id, r.observation_date.isoformat()): r
             for r in scheduled_delta(staged, "observation_date", mark, 7, reading_metrics).collect()}
    assert set(delta) == {("SPREAD", "2026-05-08"), ("MONTHLY", "2026-06-01"), ("QUARTERLY", "2026-07-01")}
    assert delta[("SPREAD", "2026-05-08")].pct_change_from_prev == D("50")
    assert delta[("MONTHLY", "2026-06-01")].prev_value == D("4.1")
    assert delta[("MONTHLY", "2026-06-01")].pct_change_from_prev == D("4.878")
    assert delta[("QUARTERLY", "2026-07-01")].prev_value is None


def seed(spark, at, lines):
    return spark.createDataFrame(
        [(ts(at), sym, f"{sym} Inc", sector, "ind", "Large Cap") for sym, sector in lines],
        schemas.COMPANY_SEED_RUNS)


def test_differing_lines_are_skipped(spark):
    lines = seed(spark, "2026-05-01 18:00:00", [("AAA", "Tech"), ("AAA", "Tech"), ("BBB", "X"), ("BBB", "Y")])
    applied, skipped = scd2.consolidate(lines)
    assert [r.symbol for r in applied.collect()] == ["AAA"]
    assert [(r.symbol, r.n_lines) for r in skipped.collect()] == [("BBB", 2)]


def test_calendar(spark):
    cal = calendar.dim_time(spark)
    assert cal.count() == 3650 and cal.where("is_weekend").count() == 1042
    rows = {r.date_day.isoformat(): r for r in cal.where(
        F.col("date_day").isin(d("2020-01-01"), d("2020-01-05"), d("2020-02-29"), d("2029-12-28"))).collect()}
    assert (rows["2020-01-01"].day_of_week, rows["2020-01-01"].day_name, rows["2020-01-01"].is_trading_day) == (3, "Wednesday", True)
    assert (rows["2020-01-05"].day_of_week, rows["2020-01-05"].day_name) == (0, "Sunday")
    assert (rows["2020-02-29"].day_of_week, rows["2020-02-29"].is_trading_day) == (6, False)
    assert rows["2029-12-28"].day_name == "Friday"
    assert cal.agg(F.max("date_day")).first()[0] == d("2029-12-28")


def test_asof_latest_takes_same_day_and_skips_other_keys(spark):
    from tidemark.operators.joins import asof_latest
    facts = spark.createDataFrame(
        [("A", d("2026-01-01"), 1), ("A", d("2026-01-05"), 2), ("B", d("2026-01-02"), 9)],
        "k string, day date, v int")
    probes = spark.createDataFrame(
        [("A", d("2025-12-31")), ("A", d("2026-01-05")), ("A", d("2026-01-04")), ("B", d("2026-01-01")),
         ("C", d("2026-01-09"))], "k string, at date")
    got = {(r.k, r.at.isoformat()): (r.asof_date, r.asof_v)
           for r in asof_latest(probes, facts, "k", "at", "day", ["v"]).collect()}
    assert got == {("A", "2025-12-31"): (None, None), ("A", "2026-01-05"): (d("2026-01-05"), 2),
                   ("A", "2026-01-04"): (d("2026-01-01"), 1), ("B", "2026-01-01"): (None, None),
                   ("C", "2026-01-09"): (None, None)}


def test_version_in_force_at_end_of_trade_date(spark):
    from tidemark.operators.joins import version_in_force
    versions = spark.createDataFrame(
        [("AAA", "k1", ts("2026-05-01 18:00:00"), ts("2026-05-04 00:00:00")),
         ("AAA", "k2", ts("2026-05-04 00:00:00"), None)],
        "_v_symbol string, company_key string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    facts = spark.createDataFrame(
        [("AAA", d(x)) for x in ("2026-04-30", "2026-05-01", "2026-05-03", "2026-05-04")] + [("BBB", d("2026-05-04"))],
        "symbol string, trade_date date")
    end_of_day = F.date_add("trade_date", 1).cast("timestamp_ntz")
    got = {(r.symbol, r.trade_date.isoformat()): r.company_key
           for r in version_in_force(facts, versions, end_of_day).collect()}
    assert got == {("AAA", "2026-04-30"): None, ("AAA", "2026-05-01"): "k1", ("AAA", "2026-05-03"): "k1",
                   ("AAA", "2026-05-04"): "k2", ("BBB", "2026-05-04"): None}
