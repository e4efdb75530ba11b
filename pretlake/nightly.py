"""Command line of the nightly run: two CSV extracts into a lasting store.

    spark-submit --py-files pretlake.zip -m pretlake.nightly \\
        /landing/opportunites.csv /landing/propositions.csv /warehouse/courtage --load-time "2025-01-01 00:00:00"

Rebuilds and checks every layer and publishes the tables. Ends with status 1 if a check fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from pretlake.plans.refresh import daily_refresh
from pretlake.sources.tables import TableStore


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pretlake.nightly", description=__doc__.splitlines()[0])
    parser.add_argument("applications", help="CSV extract of the applications, a file or a folder of files")
    parser.add_argument("offers", help="CSV extract of the offers")
    parser.add_argument("store", help="folder that holds the tables from one run to the next")
    parser.add_argument("--load-time", default=f"{dt.datetime.now():%Y-%m-%d %H:%M:%S}", help="time stamped on the loaded rows (default: now)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("pretlake-nightly").getOrCreate()
    report, published = daily_refresh(TableStore(spark, args.store), args.applications, args.offers, args.load_time)
    report.show(truncate=False)
    if published is None:
        return 1
    published.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
