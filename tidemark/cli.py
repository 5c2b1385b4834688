"""Command line entry point for the scheduled refresh.

    python -m tidemark.cli --input <folder of input tables> --warehouse <folder> \\
        [--landing-folder <folder with raw/stocks/... and raw/econ/... JSON objects>] \\
        [--seed-file companies.csv] [--as-of 2027-01-04T18:30:00] [--named]

Without --landing-folder the landed payloads come from the input folder's
price_landing and indicator_landing tables.  Without --seed-file the company seed is its companies table.
With --named, the catalog's namespaces staging and analytics show every table and model of the last run.

Exits with status 1 when a load quarantined payloads or a check failed; the
tables are written either way.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.plans.company import load_company_seed_file
from tidemark.plans.refresh import refresh
from tidemark.session import build_session
from tidemark.sources import tables
from tidemark.sources.landing import read_landing_folder


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    ap.add_argument("--warehouse", required=True, help="folder for the written tables")
    ap.add_argument("--as-of", default=None,
                    help="run time stamped on loaded rows (default: now, to the second)")
    ap.add_argument("--landing-folder", default=None,
                    help="read landed .json objects from this folder instead of landing tables")
    ap.add_argument("--seed-file", default=None, help="read the company seed from this CSV file")
    ap.add_argument("--named", action="store_true", help="make the tables readable by name")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    as_of = (dt.datetime.fromisoformat(args.as_of) if args.as_of
             else dt.datetime.now().replace(microsecond=0))
    if args.landing_folder:
        landed = read_landing_folder(spark, args.landing_folder)
        prices = landed.where(F.col("file_path").startswith("raw/stocks/"))
        readings = landed.where(F.col("file_path").startswith("raw/econ/"))
    else:
        prices, readings = tables.price_landing(spark, args.input), tables.indicator_landing(spark, args.input)
    if args.seed_file:
        folder = f"{args.warehouse.rstrip('/')}/seed_file"
        refused = load_company_seed_file(spark, args.seed_file, folder).where("NOT loaded").count()
        print(f"companies: {refused} records refused")
        seed = spark.read.schema(schemas.COMPANIES).parquet(f"{folder}/companies")
    else:
        seed = tables.companies(spark, args.input)
    result = refresh(spark, prices, readings, seed, tables.company_seed_runs(spark, args.input),
                     tables.tracked_universe(spark, args.input), args.warehouse, as_of, args.named)
    result.report.orderBy("model", "column_name", "check").show(100, truncate=False)
    for load in result.loads:
        print(f"{load.feed}: {load.rows} rows loaded, {load.quarantined} payloads quarantined")
    return 1 if result.failed else 0


if __name__ == "__main__":
    sys.exit(main())
