"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt

import pytest

from tests.conftest import data_dir
from tidemark.operators.incremental import lookback
from tidemark.plans import models, reports
from tidemark.sources import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_map_side_top1_and_no_python(spark):
    fact = models.fct_daily_prices(models.stg_stock_prices(tables.stock_prices(spark, data_dir("sf0.01"))))
    text = plan_text(fact)
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # dedup on (symbol, date), metrics on symbol: two exchanges, the second over staged rows only
    assert text.count("Exchange hashpartitioning") == 2


def test_lookback_filter_reaches_the_scan(spark):
    staged = models.stg_stock_prices(tables.stock_prices(spark, data_dir("sf0.01")))
    ctx = lookback(staged, "trade_date", dt.date(2026, 12, 1), 30)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-11-01)]" in plan_text(ctx)


def test_projection_prunes_the_scan(spark):
    raw = tables.stock_prices(spark, data_dir("sf0.01")).select("symbol", "date")
    text = plan_text(raw.distinct())
    assert "ReadSchema: struct<symbol:string,date:date>" in text


@pytest.mark.parametrize(("job", "shuffles"), [(reports.duplicate_load_summary, 2), (reports.revised_bars, 1),
                                               (reports.revised_observations, 1)])
def test_reports_on_repeats_shuffle_raw_rows_once(spark, job, shuffles):
    text = plan_text(job(spark, data_dir("sf0.01")))
    assert text.count("Exchange hashpartitioning") == shuffles
