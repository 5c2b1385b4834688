"""Landing payloads, loads, streaming restarts and restartable fact appends."""

import datetime as dt
import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidemark import schemas
from tidemark.operators import payloads as P
from tidemark.plans import ingest
from tidemark.plans.incremental import PRICES, extend
from tidemark.sources import landing as L
from tidemark.sources.fact_store import Commit, FactTable
from tidemark.streaming import jobs as S

AT = dt.datetime(2026, 5, 1, 18, 0)


def bars(*days, drop=None):
    out = {}
    for i, day in enumerate(days):
        bar = {"1. open": f"{10 + i}.5000", "2. high": "12.0000", "3. low": " 9.0000 ",
               "4. close": "11.0000", "5. volume": "1000"}
        if drop:
            bar.pop(drop)
        out[day] = bar
    return json.dumps({"Meta Data": {"2. Symbol": "brk.b"}, "Time Series (Daily)": out})


# Payloads below are made up for the test, including the broken ones.
PRICE_OBJECTS = [
    ("raw/stocks/2026-05-01/BRK.B.json", bars("2026-05-01", "2026-04-30")),
    ("raw/stocks/2026-05-02/BRK.B.json", bars("2026-05-01")),
    ("raw/stocks/2026-05-01/notes.txt", "not a payload"),
    ("raw/stocks/2026-05-01/ERR.json", json.dumps({"Error Message": "x", "Note": "y"})),
    ("raw/stocks/2026-05-01/RATE.json", json.dumps({"Note": "y"})),
    ("raw/stocks/2026-05-01/INFO.json", json.dumps({"Information": "x"})),
    ("raw/stocks/2026-05-01/BAD.json", '{"a":'),
    ("raw/stocks/2026-05-01/ZERO.json", ""),
    ("raw/stocks/2026-05-01/NOCLOSE.json", bars("2026-05-01", drop="4. close")),
]
OBS_OBJECTS = [
    ("raw/econ/2026-05-01/E1.json", json.dumps({"error_code": 400, "error_message": "z"})),
    ("raw/econ/2026-05-01/OBS.json", json.dumps({"observations": [
        {"date": "2026-05-07", "value": "0.10", "realtime_start": "x"},
        {"date": "2026-05-06", "value": "."}]})),
    ("raw/econ/2026-05-01/NONE.json", json.dumps({"observations": []})),
    ("raw/econ/README.txt", "landing area"),
]


def arrival(path, objects):
    """One landed batch as its own parquet file (timestamps in microseconds, no zone)."""
    schema = pa.schema([("file_path", pa.string()), ("body", pa.string()),
                        ("landed_at", pa.timestamp("us"))])
    pq.write_table(pa.Table.from_pylist(
        [{"file_path": p, "body": b, "landed_at": AT} for p, b in objects], schema=schema), path)


def landing(spark, objects):
    return spark.createDataFrame([(p, b, AT) for p, b in objects], schemas.LANDING)


def test_price_classification(spark):
    parsed = P.parse_prices(L.payloads(landing(spark, PRICE_OBJECTS), "stocks"))
    got = {(r.entity, r.extract_date.isoformat()): (r.status, r.error) for r in parsed.collect()}
    assert got == {
        ("BRK.B", "2026-05-01"): ("ok", None), ("BRK.B", "2026-05-02"): ("ok", None),
        ("ERR", "2026-05-01"): ("api_error", "x"), ("RATE", "2026-05-01"): ("rate_limited", "y"),
        ("INFO", "2026-05-01"): ("empty", None), ("BAD", "2026-05-01"): ("malformed", None),
        ("ZERO", "2026-05-01"): ("malformed", None), ("NOCLOSE", "2026-05-01"): ("ok", None)}


def test_observation_classification_and_missing_marker(spark):
    parsed = P.parse_observations(L.payloads(landing(spark, OBS_OBJECTS), "econ"))
    got = {r.entity: (r.status, r.error) for r in parsed.collect()}
    assert got == {"E1": ("api_error", "z"), "OBS": ("ok", None), "NONE": ("empty", None)}
    rows = P.drop_missing(P.flatten_observations(parsed)).collect()
    assert [(r.series_id, r.date.isoformat(), str(r.value)) for r in rows] == [
        ("OBS", "2026-05-07", "0.1000")]


def test_load_quarantines_and_keeps_duplicates(spark, tmp_path):
    raw = FactTable(spark, str(tmp_path / "stock_prices"), schemas.STOCK_PRICES)
    res = ingest.load_price_landing(spark, landing(spark, PRICE_OBJECTS), raw,
                                    str(tmp_path / "quarantine"), AT)
    assert (res.rows, res.quarantined, res.failed) == (3, 3, True)
    reasons = {r.entity: r.reason for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    assert reasons == {"BAD": "malformed", "ZERO": "malformed", "NOCLOSE": "invalid"}
    rows = raw.read()
    assert rows.where("symbol = 'BRK.B' AND date = '2026-05-01'").count() == 2
    assert rows.agg(F.min("low_price")).first()[0] == 9
    errors = P.price_coercion_errors(P.parse_prices(L.payloads(landing(spark, PRICE_OBJECTS), "stocks")))
    assert [(r.field, r.problem) for r in errors.collect()] == [("4. close", "missing")]


def test_landed_folder_rewrites_only_its_slice(spark, tmp_path):
    folder = str(tmp_path / "landed")
    first = L.scan_landing(landing(spark, PRICE_OBJECTS), landing(spark, OBS_OBJECTS))
    ingest.write_landed(first, folder)
    before = rows_of(ingest.read_landed(spark, folder))
    ingest.write_landed(first, folder)
    assert rows_of(ingest.read_landed(spark, folder)) == before
    changed = L.scan_landing(landing(spark, [("raw/stocks/2026-05-01/RATE.json", "{}")]),
                             landing(spark, []))
    ingest.write_landed(changed, folder)
    after = {(r.feed, r.extract_date.isoformat(), r.entity): r.body
             for r in ingest.read_landed(spark, folder).collect()}
    assert after[("stocks", "2026-05-01", "RATE")] == "{}"
    assert after[("stocks", "2026-05-01", "ERR")] == json.dumps({"Error Message": "x", "Note": "y"})
    assert len(after) == len(before)


def test_landed_payloads_are_shared_out_and_keep_their_names(spark, tmp_path):
    folder = tmp_path / "landed"
    # File names made up for the test: what folders and URLs have to escape.
    names = ["A B", "A%20B", "A+B", "A:B", "A=B", "#x", "a?b", "x%", "[q]", "\u00e9", "007", "null", *map(str, range(20))]
    objects = landing(spark, [(f"raw/econ/2026-05-01/{name}.json", f"body of {name}") for name in names])
    ingest.write_landed(L.scan_landing(landing(spark, []), objects).coalesce(1), str(folder))
    tasks = {file.name.split("-")[1] for file in folder.rglob("part-*.parquet")}
    assert len(tasks) > 1 or spark.sparkContext.defaultParallelism == 1
    stored = ingest.read_landed(spark, str(folder))
    assert rows_of(stored) == sorted(("econ", "2026-05-01", name, f"body of {name}") for name in names)
    assert stored.where("entity = 'A+B'").count() == 1


def test_stream_ingest_survives_restart(spark, tmp_path):
    run = str(tmp_path / "run")
    objs = list(PRICE_OBJECTS)
    # flat layout: one parquet file per arrival
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, part in enumerate([objs[:3], objs[3:6]]):
        arrival(str(flat / f"arrival{i}.parquet"), part)
    def run_flat():
        stream = S.file_stream(spark, str(flat), schemas.LANDING, "*.parquet", max_files=1)
        S.ingest_landing_stream(spark, stream, "stocks", f"{run}/raw", f"{run}/q", f"{run}/_ckpt")
    run_flat()
    arrival(str(flat / "arrival2.parquet"), objs[6:])
    run_flat()  # restart: only the new arrival is processed
    got = S.read_batches(spark, f"{run}/raw", schemas.STOCK_PRICES).drop("loaded_at")
    raw = FactTable(spark, str(tmp_path / "batch_raw"), schemas.STOCK_PRICES)
    ingest.load_price_landing(spark, landing(spark, objs), raw, str(tmp_path / "bq"), AT)
    assert rows_of(got) == rows_of(raw.read().drop("loaded_at"))


def test_interrupted_append_is_invisible_and_restart_completes(spark, tmp_path):
    day = dt.date(2026, 5, 1)
    rows = [("AAA", day + dt.timedelta(days=i), 10 + i) for i in range(40)]
    raw = spark.createDataFrame(
        [(s, t, Decimal(c), Decimal(c), Decimal(c), Decimal(c), 100, AT, None) for s, t, c in rows],
        schemas.STOCK_PRICES)
    staged = PRICES.stage(raw)
    table = FactTable(spark, str(tmp_path / "fct"), PRICES.schema)
    extend(table, staged.where(F.col("trade_date") < day + dt.timedelta(days=20)), PRICES)
    before = rows_of(table.read())
    mark = day + dt.timedelta(days=19)
    folder = Commit(2, "append", f"after{mark:%Y%m%d}").folder
    PRICES.metrics(staged).where(F.col("trade_date") == day + dt.timedelta(days=25)) \
        .write.parquet(f"{table.path}/data/{folder}")
    assert rows_of(table.read()) == before and table.uncommitted_folders() == [folder]
    extend(table, staged, PRICES)
    out = table.read()
    assert out.count() == 40 and out.select("trade_date").distinct().count() == 40
    extend(table, staged, PRICES)
    assert table.read().count() == 40


def test_repair_rewrites_only_touched_years(spark, tmp_path):
    from tidemark.plans.incremental import repair
    days = [dt.date(2024, 12, 20) + dt.timedelta(days=i) for i in range(30)]
    rows = [("AAA", d, Decimal(10 + i), Decimal(11 + i), Decimal(9 + i), Decimal(10 + i), 100, AT, None)
            for i, d in enumerate(days)]
    raw = spark.createDataFrame(rows, schemas.STOCK_PRICES)
    table = PRICES.table(spark, str(tmp_path / "fct"))
    extend(table, PRICES.stage(raw), PRICES)
    assert table.years() == [2024, 2025]
    before = table.layout()
    revised = raw.withColumn("close_price", F.when(F.col("date") == days[-1], F.lit(Decimal(99)))
                             .otherwise(F.col("close_price")))
    delta = repair(table, PRICES.stage(revised), PRICES)
    assert delta.count() == 1
    after = table.layout()
    assert after["year=2024"] == before["year=2024"]
    assert after["year=2025"] != before["year=2025"]
    assert rows_of(table.read()) == rows_of(PRICES.metrics(PRICES.stage(revised)))


def test_upsert_applied_twice_gives_the_same_table(spark, tmp_path):
    from tidemark.plans.incremental import upsert
    days = [dt.date(2025, 12, 28) + dt.timedelta(days=i) for i in range(10)]
    rows = [("AAA", x, Decimal(10 + i), Decimal(11 + i), Decimal(9 + i), Decimal(10 + i), 100, AT, None)
            for i, x in enumerate(days)]
    staged = PRICES.stage(spark.createDataFrame(rows, schemas.STOCK_PRICES))
    table = PRICES.table(spark, str(tmp_path / "fct"))
    extend(table, staged.where(F.col("trade_date") < days[6]), PRICES)
    delta = PRICES.metrics(staged).where(F.col("trade_date") >= days[4])
    upsert(table, delta, PRICES, key="once")
    first = rows_of(table.read())
    upsert(table, delta, PRICES, key="twice")
    assert rows_of(table.read()) == first
    assert rows_of(table.read()) == rows_of(PRICES.metrics(staged))


def test_snapshot_time_must_follow_open_versions(spark):
    import pytest as _pytest
    from tidemark.plans import company
    runs = spark.createDataFrame(
        [(dt.datetime(2026, 5, 4, 18), "AAA", "A", "Tech", "x", "Large Cap")], schemas.COMPANY_SEED_RUNS)
    seed = spark.createDataFrame([("AAA", "A", "Media", "x", "Large Cap")], schemas.COMPANIES)
    with _pytest.raises(ValueError):
        company.history_with_seed(runs, seed, dt.datetime(2026, 5, 4, 18))
    history, skipped = company.history_with_seed(runs, seed, dt.datetime(2026, 5, 5, 18))
    assert history.count() == 2 and history.where("valid_to IS NULL").count() == 1


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    root = tmp_path / "inputs"
    folder = root / "stock_prices.parquet"
    folder.mkdir(parents=True)
    day = dt.date(2026, 5, 1)
    for i in range(3):
        rows = [("AAA", day + dt.timedelta(days=i), Decimal(10 + i), Decimal(11), Decimal(9),
                 Decimal(10 + i), 100, AT, day)]
        spark.createDataFrame(rows, schemas.STOCK_PRICES).toPandas().pipe(
            lambda pdf: pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False).cast(
                pa.schema([("symbol", pa.string()), ("date", pa.date32()),
                           ("open_price", pa.decimal128(12, 4)), ("high_price", pa.decimal128(12, 4)),
                           ("low_price", pa.decimal128(12, 4)), ("close_price", pa.decimal128(12, 4)),
                           ("volume", pa.int64()), ("loaded_at", pa.timestamp("us")),
                           ("extract_date", pa.date32())])), str(folder / f"part-{i}.parquet")))
    got = S.stream_fct_daily_prices(spark, str(root), folder=str(tmp_path / "run"))
    assert got.count() == 3
    assert got.where("trade_date = '2026-05-03'").first().price_change_from_prev == Decimal(1)


def test_in_order_arrivals_make_incremental_equal_full(spark, tmp_path):
    start = dt.date(2026, 3, 2)
    days = [start + dt.timedelta(days=i) for i in range(80) if (start + dt.timedelta(days=i)).weekday() < 5]
    rows = [(sym, x, Decimal(50 + i % 7), Decimal(60), Decimal(40), Decimal(50 + (i * 3) % 11), 10, AT, None)
            for sym in ("AAA", "BBB") for i, x in enumerate(days)]
    staged = PRICES.stage(spark.createDataFrame(rows, schemas.STOCK_PRICES))
    table = PRICES.table(spark, str(tmp_path / "fct"))
    extend(table, staged.where(F.col("trade_date") <= days[40]), PRICES)
    extend(table, staged, PRICES)
    assert rows_of(table.read()) == rows_of(PRICES.metrics(staged))


def test_restart_replaces_stale_partitions_even_in_dynamic_mode(spark, tmp_path):
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        days = [dt.date(2025, 12, 29) + dt.timedelta(days=i) for i in range(8)]
        rows = [("AAA", x, Decimal(10 + i), Decimal(11 + i), Decimal(9 + i), Decimal(10 + i), 1, AT, None)
                for i, x in enumerate(days)]
        staged = PRICES.stage(spark.createDataFrame(rows, schemas.STOCK_PRICES))
        table = PRICES.table(spark, str(tmp_path / "fct"))
        extend(table, staged.where(F.col("trade_date") <= days[4]), PRICES)
        mark = days[4]
        folder = Commit(2, "append", f"after{mark:%Y%m%d}").folder
        # an interrupted attempt that left a wrong row in a year the real delta does not touch
        stale = PRICES.metrics(staged).where(F.col("trade_date") == days[0]).withColumn("year", F.lit(2025))
        stale.write.partitionBy("year").parquet(f"{table.path}/data/{folder}")
        extend(table, staged, PRICES)
        assert rows_of(table.read()) == rows_of(PRICES.metrics(staged))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)


def test_compaction_keeps_rows_and_folds_runs(spark, tmp_path):
    days = [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(12)]
    rows = [("AAA", x, Decimal(10 + i), Decimal(11 + i), Decimal(9 + i), Decimal(10 + i), 1, AT, None)
            for i, x in enumerate(days)]
    staged = PRICES.stage(spark.createDataFrame(rows, schemas.STOCK_PRICES))
    table = PRICES.table(spark, str(tmp_path / "fct"))
    for cut in days[4::3]:
        extend(table, staged.where(F.col("trade_date") <= cut), PRICES)
    before = rows_of(table.read())
    assert len(table.layout()["year=2026"]) > 1
    table.compact()
    assert rows_of(table.read()) == before and len(table.layout()["year=2026"]) == 1


def test_indicator_stream_handles_late_and_revised_readings(spark, tmp_path):
    from tidemark.plans.incremental import READINGS
    root = tmp_path / "inputs"
    folder = root / "econ_indicators.parquet"
    folder.mkdir(parents=True)
    schema = pa.schema([("series_id", pa.string()), ("date", pa.date32()), ("value", pa.decimal128(18, 4)),
                        ("loaded_at", pa.timestamp("us")), ("extract_date", pa.date32())])
    day = dt.date(2026, 5, 1)
    arrivals = [
        [("S1", day + dt.timedelta(days=2), Decimal("1.5"), dt.datetime(2026, 5, 3, 18), day)],
        [("S1", day, Decimal("1.0"), dt.datetime(2026, 5, 4, 18), day),          # late, older date
         ("S2", day, Decimal("-2.0"), dt.datetime(2026, 5, 4, 18), day)],
        [("S1", day + dt.timedelta(days=2), Decimal("1.25"), dt.datetime(2026, 5, 5, 18), day)],  # revision
    ]
    for i, rows in enumerate(arrivals):
        pq.write_table(pa.Table.from_pylist(
            [dict(zip(schema.names, r)) for r in rows], schema=schema), str(folder / f"part-{i}.parquet"))
    got = S.stream_fct_econ_readings(spark, str(root), folder=str(tmp_path / "run"))
    batch = spark.read.schema(schemas.ECON_INDICATORS).parquet(str(folder))
    want = READINGS.metrics(READINGS.stage(batch))
    assert rows_of(got) == rows_of(want)
    s1 = {r.observation_date: r for r in got.where("series_id = 'S1'").collect()}
    assert s1[day + dt.timedelta(days=2)].observation_value == Decimal("1.25")
    assert s1[day + dt.timedelta(days=2)].prev_value == Decimal("1.0")


def test_per_symbol_marks_carry_trailing_and_new_symbols(spark, tmp_path):
    from tidemark.operators.incremental import per_entity_delta, scheduled_delta
    day = dt.date(2026, 5, 1)
    def bar(sym, i):
        return (sym, day + dt.timedelta(days=i), Decimal(10 + i), Decimal(11 + i), Decimal(9 + i),
                Decimal(10 + i), 1, AT, None)
    first = [bar("FAST", i) for i in range(10)] + [bar("SLOW", i) for i in range(5)]
    later = first + [bar("FAST", 10), bar("SLOW", 5), bar("SLOW", 6), bar("NEW", 2), bar("NEW", 3)]
    target = PRICES.metrics(PRICES.stage(spark.createDataFrame(first, schemas.STOCK_PRICES)))
    staged = PRICES.stage(spark.createDataFrame(later, schemas.STOCK_PRICES))
    per = {(r.symbol, r.trade_date.day) for r in per_entity_delta(
        staged, target, "symbol", "trade_date", 30, PRICES.metrics).collect()}
    assert per == {("FAST", 11), ("SLOW", 6), ("SLOW", 7), ("NEW", 3), ("NEW", 4)}
    glob = {(r.symbol, r.trade_date.day) for r in scheduled_delta(
        staged, "trade_date", day + dt.timedelta(days=9), 30, PRICES.metrics).collect()}
    assert glob == {("FAST", 11)}


def test_load_counts_rows_while_writing_and_refuses_missing_keys(spark, tmp_path):
    raw = FactTable(spark, str(tmp_path / "econ"), schemas.ECON_INDICATORS)
    # readings made up for the test; the second load has one without a date
    day, at = dt.date(2026, 5, 1), dt.datetime(2026, 5, 2)
    good = spark.createDataFrame([("A", day, None, at, day)] * 3, schemas.ECON_INDICATORS).repartition(2)
    bad = spark.createDataFrame([("B", None, None, at, day)], schemas.ECON_INDICATORS)
    refused = spark.createDataFrame([("x",)] * 2, "file_path string")

    def load(rows, quarantine):
        return ingest.load_raw(spark, rows, quarantine, "econ", raw, str(tmp_path / "q"), ["series_id", "date"])

    assert load(good, refused) == ingest.LoadResult("econ", 3, 2)
    with pytest.raises(ValueError, match="date"):
        load(bad, refused)
    assert raw.read().count() == 3
    assert load(good.limit(0), refused.limit(0)) == ingest.LoadResult("econ", 0, 0) and raw.read().count() == 0
    assert load(spark.createDataFrame([], schemas.ECON_INDICATORS), refused) == ingest.LoadResult("econ", 0, 2)


def test_streamed_report_equals_the_batch_report_after_every_arrival(spark, tmp_path):
    # payloads made up for the test; the second arrival adds to a date of the first, and one path has no date
    good, root = json.dumps({"Time Series (Daily)": bars("2026-05-01")}), str(tmp_path / "in")
    arrivals = [[("raw/stocks/2026-05-01/A.json", good), ("raw/stocks/x/D.json", "{")],
                [("raw/stocks/2026-05-01/B.json", '{"Note": "slow"}'), ("raw/stocks/2026-05-04/A.json", good)]]
    universe = spark.createDataFrame([("stocks", e, None, None) for e in "ABC"], schemas.TRACKED_UNIVERSE)
    universe.write.parquet(f"{root}/tracked_universe.parquet")
    spark.createDataFrame([], schemas.LANDING).coalesce(1).write.parquet(f"{root}/indicator_landing.parquet")
    for arrival in arrivals:
        (spark.createDataFrame([(*x, AT) for x in arrival], schemas.LANDING).coalesce(1)
         .write.mode("append").parquet(f"{root}/price_landing.parquet"))
        streamed = S.stream_ingest_report(spark, root, str(tmp_path / "run"))
        assert rows_of(streamed) == rows_of(ingest.ingest_report(spark, root, str(tmp_path / "batch")), streamed.columns)


def test_expired_loads_are_gone_and_readers_see_no_change(spark, tmp_path):
    path, day = str(tmp_path / "econ"), dt.date(2026, 5, 1)
    FactTable(spark, path, schemas.ECON_INDICATORS).write_base(
        spark.createDataFrame([], schemas.ECON_INDICATORS), key=f"{AT:{ingest.LOAD_KEY}}")
    raw = FactTable(spark, path, schemas.ECON_INDICATORS)  # didn't write the load above
    for n in range(1, 5):
        rows = spark.createDataFrame([("A", day, Decimal(n), AT, day)] * n, schemas.ECON_INDICATORS)
        raw.write_base(rows, key=f"{AT + dt.timedelta(days=n):{ingest.LOAD_KEY}}")
    now = rows_of(raw.read())
    assert len(raw.expire(keep=3)) == 1 and len(raw.expire(keep=2)) == 1 and raw.expire(keep=2) == []
    assert rows_of(raw.read()) == now and len(now) == 4
    assert [r.n_rows for r in ingest.stored_loads(raw, "econ").orderBy("loaded_at").collect()] == [0, 3, 4]
    assert sorted(p.name[:8] for p in (tmp_path / "econ/data").iterdir()) == ["00000001", "00000004", "00000005"]
