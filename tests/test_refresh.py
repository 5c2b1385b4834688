"""Refreshes on one warehouse: names, run reports, company history and landed files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of
from tidemark import schemas
from tidemark.plans import ingest, models
from tidemark.plans.refresh import named_tables, refresh
from tidemark.plans.warehouse import Warehouse, run_history
from tidemark.sources import landing as L
from tidemark.sources import tables

FIRST, SECOND, THIRD = (dt.datetime(2027, 1, day, 18, 30) for day in (4, 5, 6))


def run(spark, warehouse, as_of, landed_until, tier):
    """One refresh that knows the objects landed by a day; the first company has `tier`."""
    root = data_dir("sf0.001")
    landed = [table(spark, root).where(F.col("landed_at") < F.lit(landed_until))
              for table in (tables.price_landing, tables.indicator_landing)]
    # a seed line made up for the test
    seed = spark.createDataFrame([("AAA", "Alpha", "Tech", None, tier)], schemas.COMPANIES)
    return refresh(spark, *landed, seed, tables.company_seed_runs(spark, root).limit(0),
                   tables.tracked_universe(spark, root), warehouse, as_of, named=True)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ware house"))
    run(spark, path, FIRST, "2026-10-01", "Small Cap")
    first = {r.table_name: r.n_rows for r in named_tables(spark).collect()}
    run(spark, path, SECOND, "2028-01-01", "Mid Cap")
    return path, first


def test_names_show_the_last_refresh(spark, warehouse):
    path, first = warehouse
    now = {r.table_name: r for r in named_tables(spark).collect()}
    assert now["fct_daily_prices"].n_rows > first["fct_daily_prices"] == first["stg_stock_prices"] > 0
    wh = Warehouse(spark, path)
    for name in ("stock_prices", "econ_indicators"):
        assert rows_of(spark.table(f"staging.{name}")) == rows_of(wh.table(name).read())
    for name in ("companies", "snap_company", "dim_company", "fct_daily_prices", "fct_econ_readings"):
        assert spark.table(f"analytics.{name}").schema == wh.table(name).schema
        assert rows_of(spark.table(f"analytics.{name}")) == rows_of(wh.table(name).read())
    assert {name for name, row in now.items() if row.kind == "view"} == {"stg_stock_prices", "stg_econ_indicators"}


def test_staging_views_equal_the_models(spark, warehouse):
    for view, build, raw in (("stg_stock_prices", models.stg_stock_prices, "stock_prices"),
                             ("stg_econ_indicators", models.stg_econ_indicators, "econ_indicators")):
        staged, shown = build(spark.table(f"staging.{raw}")), spark.table(f"analytics.{view}")
        assert shown.columns == staged.columns and rows_of(shown) == rows_of(staged)


def test_every_run_leaves_a_report(spark, warehouse):
    path, _ = warehouse
    before = {r.as_of: r for r in run_history(spark, path).collect()}
    assert set(before) == {FIRST, SECOND} and before[SECOND].price_rows > before[FIRST].price_rows
    history = rows_of(Warehouse(spark, path).table("snap_company").read())
    assert len(history) == 2  # the tier changed between the runs
    run(spark, path, SECOND, "2028-01-01", "Mid Cap")
    assert {r.as_of: r for r in run_history(spark, path).collect()} == before
    assert rows_of(Warehouse(spark, path).table("snap_company").read()) == history
    with pytest.raises(ValueError, match="not after"):
        run(spark, path, FIRST, "2028-01-01", "Large Cap")  # the past can't be changed any more
    after = {r.as_of: r for r in run_history(spark, path).collect()}
    assert after[FIRST].failed and after[FIRST].price_rows is None and after[SECOND] == before[SECOND]


def test_every_landed_file_is_reported(spark, tmp_path):
    # file names and bodies made up for the test: blanks, a percent sign, an umlaut, an empty and a broken file
    bar = '{"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "%s", "5. volume": "7"}'
    prices = '{"Time Series (Daily)": {"2026-05-01": %s, "2026-05-04": %s}}'
    files = {"raw/stocks/2026-05-04/A B%20+.json": (prices % (bar % 1, bar % 2), "ok", 2),
             "raw/stocks/2026-05-04/ZÜ.json": ("", "malformed", 0),
             "raw/stocks/no date/C.json": (prices % (bar % 1, bar % "N/A"), "invalid", 0),
             "raw/econ/2026-05-04/GDP.json": ('{"observations": [{"date": "2026-05-01", "value": "."}, '
                                              '{"date": "2026-05-02", "value": "3"}]}', "ok", 1),
             "raw/econ/2026-05-04/X.json": ('{"observations": []}', "empty", 0)}
    root = tmp_path / "landed files"
    for name, (body, *_) in [*files.items(), ("raw/econ/README.txt", ("x",)), ("raw/stocks/2026-05-04/D.JSON", ("{}",))]:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(body.encode())
    report = ingest.load_landing_folder(spark, str(root), warehouse=str(tmp_path / "w")).collect()
    assert {r.file_path: (r.status, r.n_rows) for r in report} == {name: tuple(x[1:]) for name, x in files.items()}
    assert {r.entity: str(r.extract_date) for r in report if r.feed == "stocks"} == {
        "A B%20+": "2026-05-04", "ZÜ": "2026-05-04", "C": "None"}
    quarantined = spark.read.parquet(str(tmp_path / "w/quarantine/stocks")).collect()
    assert {(r.entity, r.reason) for r in quarantined} == {("ZÜ", "malformed"), ("C", "invalid")}
    assert spark.read.parquet(str(tmp_path / "w/load_report/stocks")).first().failed
    assert {r.file_path: r.body for r in L.read_landing_folder(spark, f"{root}/").collect()} == {
        name: x[0] for name, x in files.items()}
