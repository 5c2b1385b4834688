"""Bodies with white space around them, run-together objects and single broken entries."""

import datetime as dt

import pytest

from tidemark.operators import payloads as P
from tidemark.plans import ingest, reports
from tidemark.plans.ingest import status_report
from tidemark.sources.landing import read_landing_folder

AT = dt.datetime(2027, 1, 4, 18, 30)
BAR = '{"1. open":"1","2. high":"2","3. low":"1","4. close":"%s","5. volume":"7"}'


def price(entries):
    return '{"Time Series (Daily)":{%s}}' % ",".join(f'"{day}":{bar}' for day, bar in entries)


def landing(spark, feed, bodies):
    rows = [(f"raw/{feed}/2026-07-01/E{i}.json", body, AT) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_path string, body string, landed_at timestamp_ntz")


GOOD_PRICE, GOOD_READING = price([("2026-07-01", BAR % "1.5")]), '{"observations":[{"date":"2026-07-01","value":"3"}]}'


@pytest.mark.parametrize("feed,good", [("stocks", GOOD_PRICE), ("econ", GOOD_READING)])
def test_white_space_around_a_body_and_two_objects_in_one(spark, feed, good):
    bodies = [good + "\n", f"\r\n\t {good} \n", good + good, good + "," + good, good + "x", "[1]", ""]
    parse, pick = ((P.parse_prices, ingest.price_payloads) if feed == "stocks"
                   else (P.parse_observations, ingest.indicator_payloads))
    got = {r.entity: r.status for r in parse(pick(landing(spark, feed, bodies))).collect()}
    assert [got[f"E{i}"] for i in range(7)] == ["ok", "ok"] + ["malformed"] * 5


def test_one_broken_bar_leaves_the_body_ok_and_quarantines_it(spark):
    body = price([("2026-07-01", BAR % "1.5"), ("2026-07-02", '"n/a"'), ("2026-07-03", "null")])
    parsed = ingest.classified_prices(landing(spark, "stocks", [body]))
    assert [r.status for r in parsed.collect()] == ["ok"]
    assert [str(r.date) for r in P.flatten_prices(parsed).collect()] == ["2026-07-01"]
    assert [r.reason for r in ingest.price_quarantine(parsed).collect()] == ["invalid"]
    assert ingest.raw_price_rows(parsed, AT).count() == 0


def test_one_broken_observation_leaves_the_body_ok_and_quarantines_it(spark):
    parsed = ingest.classified_observations(landing(
        spark, "econ", ['{"observations":[{"date":"2026-07-01","value":"3"},5,null]}']))
    assert [r.status for r in parsed.collect()] == ["ok"]
    assert [r.reason for r in ingest.indicator_quarantine(parsed).collect()] == ["invalid"]
    assert [float(r.value) for r in P.drop_missing(P.flatten_observations(parsed)).collect()] == [3.0]


def test_a_price_with_more_decimals_than_the_column_is_refused(spark):
    parsed = ingest.classified_prices(landing(spark, "stocks", [
        price([("2026-07-01", BAR % "1.23456"), ("2026-07-02", BAR % "1.23450")])]))
    assert [str(r.close_price) for r in P.flatten_prices(parsed).collect()] == ["1.2345"]
    assert [(r.field, r.problem) for r in P.price_coercion_errors(parsed).collect()] == [("4. close", "not_a_number")]


def test_each_body_is_parsed_once(spark):
    flat = P.flatten_prices(ingest.classified_prices(landing(spark, "stocks", [GOOD_PRICE])))
    plan = flat._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") + plan.count("jsontostructs") == 2  # the body, and each bar


def test_missing_entities_of_an_undated_group(spark):
    statuses = spark.createDataFrame([("econ", None, "A", "ok"), ("econ", dt.date(2026, 7, 1), "B", "ok")],
                                     "feed string, extract_date date, entity string, status string")
    universe = spark.createDataFrame([("econ", "A"), ("econ", "B")], "feed string, entity_id string")
    got = {(r.extract_date, r.status): r.entities for r in status_report(statuses, universe).collect()}
    assert got == {(None, "ok"): ["A"], (None, "missing"): ["B"],
                   (dt.date(2026, 7, 1), "ok"): ["B"], (dt.date(2026, 7, 1), "missing"): ["A"]}


def test_landing_folder_with_blanks_and_signs_in_its_paths(spark, tmp_path):
    folder = tmp_path / "landed files" / "raw" / "stocks" / "2026-07-01"
    folder.mkdir(parents=True)
    for name in ("A B.json", "C+D.json"):
        (folder / name).write_text(GOOD_PRICE + "\n")
    got = ingest.classified_prices(read_landing_folder(spark, str(tmp_path / "landed files"))).collect()
    assert {(r.entity, r.status) for r in got} == {("A B", "ok"), ("C+D", "ok")}


def test_monthly_mean_keeps_a_repeating_decimal(spark, tmp_path):
    rows = [("S", dt.date(2026, 7, d), v, AT, dt.date(2026, 7, 9)) for d, v in ((1, "0.0001"), (2, "0.0001"), (3, "0.0002"))]
    frame = spark.createDataFrame(rows, "series_id string, date date, value string, loaded_at timestamp_ntz, extract_date date")
    frame.withColumn("value", frame["value"].cast("decimal(18,4)")).write.parquet(str(tmp_path / "econ_indicators.parquet"))
    assert reports.indicator_monthly_mean(spark, str(tmp_path)).first().mean_value == 0.0004 / 3
