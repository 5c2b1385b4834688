"""Laws: staging ignores input order and exact copies; approximations stay in their bounds."""

import datetime as dt
import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of
from tidemark import schemas
from tidemark.operators.dedup import stage_stock_prices
from tidemark.plans import reports

price = st.one_of(st.none(), st.decimals(min_value=0, max_value=50, places=4))
row = st.tuples(st.sampled_from(["A", "a", "A "]), st.integers(0, 3), price, price,
                st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 2),
                st.one_of(st.none(), st.integers(0, 2)))


def to_rows(values):
    base = dt.date(2026, 5, 1)
    return [(sym, base + dt.timedelta(days=day), o, o, c, c, vol,
             dt.datetime(2026, 5, 1, 18) + dt.timedelta(hours=la),
             None if ex is None else base + dt.timedelta(days=ex))
            for sym, day, o, c, vol, la, ex in values]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25), st.randoms())
def test_staging_ignores_order_and_copies(spark, values, rnd):
    rows = to_rows(values)
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    copies = shuffled + shuffled[: len(shuffled) // 2]
    a = stage_stock_prices(spark.createDataFrame(rows, schemas.STOCK_PRICES))
    b = stage_stock_prices(spark.createDataFrame(copies, schemas.STOCK_PRICES).repartition(3))
    assert rows_of(a) == rows_of(b)
    assert a.count() == len({(r[0], r[1]) for r in rows})


def _rank_ok(values, got, q):
    """got is one of the values with ascending rank within 0.01 n (at least 1) of ceil(q n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_approx_quantiles_within_rank_bound(spark):
    root = data_dir("sf0.01")
    approx = {r.symbol: r for r in reports.approx_close_quantiles(spark, root).collect()}
    staged = reports._staged_prices(spark, root).where(F.col("close_price").isNotNull())
    by_symbol = {}
    for r in staged.select("symbol", "close_price").collect():
        by_symbol.setdefault(r.symbol, []).append(r.close_price)
    assert set(approx) == set(by_symbol)
    for sym, vals in by_symbol.items():
        assert approx[sym].n == len(vals)
        assert _rank_ok(vals, approx[sym].q50, 0.5) and _rank_ok(vals, approx[sym].q90, 0.9)


def test_approx_distinct_within_five_percent(spark):
    root = data_dir("sf0.01")
    est = {r.extract_date: r.est_keys for r in reports.approx_distinct_bars_per_extract(spark, root).collect()}
    exact = {r.extract_date: r.n for r in spark.read.parquet(f"{root}/stock_prices.parquet")
             .groupBy("extract_date").agg(F.count_distinct("symbol", "date").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)




sector = st.sampled_from(["Tech", "Energy", "tech", "Tech ", None])
seed_line = st.tuples(st.sampled_from(["AAA", "BBB", "CCC"]), sector)
runs = st.lists(st.lists(seed_line, max_size=5), min_size=1, max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(runs)
def test_scd2_replay_equals_folded_snapshots(spark, run_lines):
    from tidemark.operators import scd2
    start = dt.datetime(2026, 5, 1, 18)
    lines = [(start + dt.timedelta(days=i), sym, f"{sym} Inc", sec, "ind", "Mid Cap")
             for i, run in enumerate(run_lines) for sym, sec in run]
    if not lines:
        return
    states = spark.createDataFrame(lines, schemas.COMPANY_SEED_RUNS)
    applied, _ = scd2.consolidate(states)
    replayed = scd2.replay_states(applied)
    folded = spark.createDataFrame([], schemas.SNAP_COMPANY)
    for i, run in enumerate(run_lines):
        at = start + dt.timedelta(days=i)
        if not run:
            continue
        st_i, _ = scd2.consolidate(states.where(F.col("run_at") == F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")))
        folded = scd2.snapshot(folded, st_i.drop("run_at"), at)
    assert rows_of(replayed, scd2.HISTORY_COLUMNS) == rows_of(folded, scd2.HISTORY_COLUMNS)
    history = replayed.collect()
    by_symbol = {}
    for r in history:
        by_symbol.setdefault(r.symbol, []).append((r.valid_from, r.valid_to))
    for versions in by_symbol.values():
        versions.sort()
        assert sum(1 for _, end in versions if end is None) <= 1
        for (s1, e1), (s2, _) in zip(versions, versions[1:]):
            assert e1 == s2


bar = st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 30), st.integers(1, 4) | st.none(),
                st.integers(1, 9), st.integers(0, 3))


def raw_bars(spark, values):
    """(symbol, day, extract, close, load hour) -> raw rows; extract None means undated."""
    base = dt.date(2026, 3, 2)
    rows = [(sym, base + dt.timedelta(days=day), Decimal(c), Decimal(c + 1), Decimal(c - 1) if c > 1 else Decimal(1),
             Decimal(c), 100, dt.datetime(2026, 4, 1 + (ex or 0), 18) + dt.timedelta(hours=h),
             None if ex is None else base + dt.timedelta(days=28 + 3 * ex))
            for sym, day, ex, c, h in values]
    return spark.createDataFrame(rows, schemas.STOCK_PRICES)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bar, min_size=2, max_size=40), st.integers(1, 4))
def test_repair_equals_full_build(spark, values, cut_run):
    import tempfile
    from tidemark.operators.incremental import first_run_rows
    from tidemark.plans.incremental import PRICES, extend, repair
    raw = raw_bars(spark, values)
    cut = dt.date(2026, 3, 2) + dt.timedelta(days=28 + 3 * cut_run)
    table = PRICES.table(spark, tempfile.mkdtemp(prefix="tidemark-prop-"))
    extend(table, PRICES.stage(first_run_rows(raw, cut)), PRICES)
    if not table.exists():
        return
    repair(table, PRICES.stage(raw), PRICES)
    assert rows_of(table.read()) == rows_of(PRICES.metrics(PRICES.stage(raw)))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bar, min_size=2, max_size=40))
def test_replay_equals_run_by_run(spark, values):
    import tempfile
    from tidemark.operators import incremental as inc
    from tidemark.plans.incremental import PRICES, extend
    from tidemark.sources.fact_store import FactTable
    raw = raw_bars(spark, values)
    extracts = sorted({r[0] for r in raw.select("extract_date").where("extract_date IS NOT NULL").collect()})
    if not extracts:
        return
    replayed = inc.replay_scheduled(
        raw, inc.run_marks(raw, "date"), "date", PRICES.lookback_days,
        lambda df: PRICES.stage(df, group=["run"]), "trade_date",
        lambda df: PRICES.metrics(df, group=["run"])).drop("run")
    table = FactTable(spark, tempfile.mkdtemp(prefix="tidemark-prop-"), PRICES.schema)
    for ex in extracts:
        extend(table, PRICES.stage(inc.first_run_rows(raw, ex)), PRICES)
    assert rows_of(replayed, schemas.columns(PRICES.schema)) == rows_of(table.read())
