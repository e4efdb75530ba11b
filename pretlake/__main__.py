"""Command line: run one job over an extracts folder and store its result.

    spark-submit --py-files pretlake.zip -m pretlake bank_metrics /data/extracts /data/out/bank_metrics
    python -m pretlake --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession


def available_jobs() -> dict:
    from pretlake import jobs, models

    found = {}
    for module in (jobs, models):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            signature = inspect.signature(fn)
            needed = [p.name for p in signature.parameters.values() if p.default is p.empty]
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if needed == ["spark", "folder"] and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pretlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the extract tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to, as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.folder and args.output) or args.job not in jobs:
        parser.print_usage()
        return 2
    spark = SparkSession.builder.appName(f"pretlake-{args.job}").getOrCreate()
    jobs[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
