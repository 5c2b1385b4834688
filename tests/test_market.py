"""Splits, backfills, peers, backtests and forecasts on hand-made rows."""

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of
from tidemark import schemas
from tidemark.operators.splits import adjust_for_splits
from tidemark.plans import market

DAY = dt.date(2026, 3, 2)


def raw_bars(spark, rows):
    """Raw rows from (symbol, date, close, load day, extract date)."""
    return spark.createDataFrame(
        [(s, d, *[None if c is None else Decimal(str(c))] * 4, 600, dt.datetime.combine(at, dt.time()), x)
         for s, d, c, at, x in rows], schemas.STOCK_PRICES)


def day(n):
    return DAY + dt.timedelta(n)


def test_a_row_reflects_the_splits_up_to_its_extract(spark):
    raw = raw_bars(spark, [("A", day(0), 60, day(9), day(1)), ("A", day(1), 60, day(9), day(3)), ("B", day(0), 60, day(9), None),
                           ("B", day(3), 60, day(9), None), ("C", day(0), None, day(9), day(0))])
    splits = spark.createDataFrame(
        [("A", day(2), 2, 1), ("A", day(2), 2, 1), ("A", day(4), 3, 1), ("A", day(60), 5, 1), ("A", day(5), 0, 1),
         ("B", day(3), 7, 1), ("B", day(4), 1, 10)], schemas.STOCK_SPLITS)
    got = {(r.symbol, r.trade_date): (r.split_factor, r.close_price, r.volume)
           for r in adjust_for_splits(raw, splits, day(30)).collect()}
    assert got == {("A", day(0)): (6, 10, 3600), ("A", day(1)): (3, 20, 1800), ("B", day(0)): (0.1, 600, 60),
                   ("B", day(3)): (0.1, 600, 60), ("C", day(0)): (1, None, 600)}


def test_a_close_exactly_a_cent_off_is_still_the_split(spark):
    raw = raw_bars(spark, [(s, day(0), c, day(n), day(n)) for s, closes in
                           {"A": (10, 5.01), "B": (10, 5.02), "C": (10, 10), "D": (10, None)}.items()
                           for n, c in zip((1, 3), closes, strict=True)])
    splits = spark.createDataFrame([("A", day(3), 2, 1), ("B", day(2), 2, 1), ("C", day(1), 2, 1)], schemas.STOCK_SPLITS)
    got = {r.symbol: (r.n_compared, r.n_unchanged, r.n_split, r.n_corrected) for r in market.revision_causes(raw, splits).collect()}
    assert got == {"A": (1, 0, 1, 0), "B": (1, 0, 0, 1), "C": (1, 1, 0, 0), "D": (0, 0, 0, 0)}


def test_backfill_asks_for_everything_only_where_a_compact_request_is_too_short(spark):
    # Monday to Friday; the market's day 5 is a Saturday
    raw = raw_bars(spark, [("ALL", day(n), 1, day(9), None) for n in range(6)] + [
        ("OLD", day(0), 1, day(9), None), ("OLD", day(4), 1, day(9), None), ("NEW", day(3), 1, day(9), None),
        ("NEW", day(4), None, day(9), None)])
    universe = spark.createDataFrame([("stocks", s, None, DAY) for s in ("ALL", "OLD", "NEW", "NEW", "NONE", "new")],
                                     schemas.TRACKED_UNIVERSE)
    got = {r.symbol: tuple(r)[1:] for r in market.backfill_plan(raw, universe, compact=2).collect()}
    assert got == {"ALL": (0, None, None, "none"), "OLD": (3, day(1), day(3), "full"), "NEW": (1, day(4), day(4), "compact"),
                   "NONE": (None, None, None, "full"), "new": (None, None, None, "full")}


def test_peers_dont_depend_on_the_blocks_and_leave_out_flat_returns(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(0, 0.01, 80)
    series = {f"S{i}": base * i + rng.normal(0, 0.01, 80) for i in range(9)} | {"FLAT": np.full(80, 0.1), "COPY": base, "TWIN": base}
    returns = spark.createDataFrame([(s, day(n), float(x)) for s, xs in series.items() for n, x in enumerate(xs)],
                                    "symbol string, trade_date date, ret double")
    one = market.closest_peers(returns, blocks=1)
    assert rows_of(one) == rows_of(market.closest_peers(returns, blocks=5))
    best = {r.symbol: r for r in one.where("place = 1").collect()}
    assert set(best) == set(series) - {"FLAT"} and best["COPY"].peer == "TWIN" and best["TWIN"].correlation > 1 - 1e-9
    assert market.closest_peers(returns, least=81).count() == 0


def test_later_closes_change_nothing_that_is_held(spark):
    adjusted = market.split_adjusted_prices(spark, data_dir("sf0.01"))
    cut = dt.date(2025, 1, 1)
    whole = market.momentum(adjusted).where(F.col("month") < cut)
    assert whole.count() > 12
    assert rows_of(whole) == rows_of(market.momentum(adjusted.where(F.col("trade_date") < cut)))
