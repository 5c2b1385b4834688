"""Landing folders, the seed CSV and catalog tables."""

import json

import pytest

from tidemark import schemas
from tidemark.plans import company
from tidemark.sources import catalog
from tidemark.sources import landing as L


def test_landing_folder_reads_whole_json_objects(spark, tmp_path):
    day = tmp_path / "raw" / "stocks" / "2026-05-01"
    day.mkdir(parents=True)
    body = json.dumps({"Time Series (Daily)": {"2026-05-01": {"1. open": "1"}}}, indent=2)
    (day / "BRK.B.json").write_text(body)
    (day / "notes.txt").write_text("skip me")
    df = L.read_landing_folder(spark, str(tmp_path))
    rows = df.collect()
    assert [(r.file_path, r.body) for r in rows] == [("raw/stocks/2026-05-01/BRK.B.json", body)]
    ids = L.payloads(df, "stocks").collect()
    assert [(r.entity, r.extract_date.isoformat()) for r in ids] == [("BRK.B", "2026-05-01")]


HEADER = "symbol,company_name,sector,industry,market_cap_tier\n"


def test_seed_file_keeps_values_and_reports_broken_records(spark, tmp_path):
    # company lines made up for the test; blanks, repeats, a lower-case tier and missing fields are deliberate
    path = tmp_path / "companies.csv"
    path.write_text(HEADER + "AAA, Alpha Corp ,Tech,,large cap\n" * 2
                    + 'BBB,"Be""ta, \\ Sons\r\nÜ","",Oil,Mid Cap\n'
                    + 'CCC,"Gamma, ""G"", Inc",Energy,Small Cap\nDDD,a,b,c,d,e\nEEE\n', newline="")
    report = company.load_company_seed_file(spark, str(path), str(tmp_path / "seed"))
    assert [tuple(r)[5:] for r in report.collect()] == [(5, True)] * 3 + [(4, False), (6, False), (1, False)]
    seed = spark.read.parquet(str(tmp_path / "seed/companies"))
    assert seed.schema == schemas.COMPANIES
    alpha = ("AAA", " Alpha Corp ", "Tech", None, "large cap")
    assert sorted(map(tuple, seed.collect()), key=str) == [
        alpha, alpha, ("BBB", 'Be"ta, \\ Sons\r\nÜ', "", "Oil", "Mid Cap")]
    refused = spark.read.parquet(str(tmp_path / "seed/companies_refused")).collect()
    assert {(r.symbol, r.record) for r in refused} == {
        ("CCC", 'CCC,"Gamma, ""G"", Inc",Energy,Small Cap'), ("DDD", "DDD,a,b,c,d,e"), ("EEE", "EEE")}
    dup = company.duplicate_symbols(seed).collect()
    assert [(r.symbol, r.n_lines, r.n_distinct) for r in dup] == [("AAA", 2, 1)]


@pytest.mark.parametrize("header", ["Symbol" + HEADER[6:], "company_name,symbol" + HEADER[19:], HEADER[:-1] + ",notes\n"])
def test_seed_file_with_another_header_is_refused(spark, tmp_path, header):
    (tmp_path / "companies.csv").write_text(header + "a,b,c,d,e\n")
    with pytest.raises(ValueError, match="header"):
        company.load_company_seed_file(spark, str(tmp_path / "companies.csv"), str(tmp_path / "seed"))


def test_raw_tables_created_once(spark, tmp_path):
    names = catalog.create_raw_tables(spark, "tidemark_test_staging", str(tmp_path / "raw"))
    again = catalog.create_raw_tables(spark, "tidemark_test_staging", str(tmp_path / "raw"))
    assert names == again
    assert spark.table("tidemark_test_staging.stock_prices").schema == schemas.STOCK_PRICES
    assert spark.table("tidemark_test_staging.econ_indicators").count() == 0
