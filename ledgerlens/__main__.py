"""Run the sheet 30.2 report job from the command line.

    spark-submit --py-files ledgerlens.zip ledgerlens/__main__.py --system 9000 \\
        --start 2024-09-01 --end 2024-09-30 --postings /data/eks_postings \\
        --offices /data/filial_map --rules /data/purpose_rules --target /reports/sheet302/9000/2024-09

or locally `python -m ledgerlens` with the same arguments.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledgerlens.plans.reports import run_report
from ledgerlens.profiles import PROFILES
from ledgerlens.sources.readers import LedgerSources


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Build the sheet 30.2 report for one system and period.")
    parser.add_argument("--system", required=True, choices=sorted(PROFILES), help="source system code")
    parser.add_argument("--start", required=True, help="first day of the period, yyyy-MM-dd")
    parser.add_argument("--end", required=True, help="last day of the period, yyyy-MM-dd")
    parser.add_argument("--postings", required=True, help="the system's postings dataset")
    parser.add_argument("--offices", required=True, help="the office dimension")
    parser.add_argument("--rules", required=True, help="the purpose-rule table")
    parser.add_argument("--target", required=True, help="output folder, replaced as a whole")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"], help="input format")
    parser.add_argument("--single-file", action="store_true", help="deliver exactly one Parquet file")
    parser.add_argument("--share-scope", action="store_true", help="keep the scoped postings once for all branches")
    parser.add_argument("--check", default="as_written", choices=["as_written", "own_keys", "anti"])
    parser.add_argument("--office", default="all", choices=["all", "one"])
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"sheet302-{args.system}").getOrCreate()
    sources = LedgerSources(postings={args.system: args.postings}, offices=args.offices, rules=args.rules, fmt=args.format)
    options = {"office": args.office}
    if args.system == "9000":
        options["check"] = args.check
    run_report(
        spark, sources, args.target, args.start, args.end, args.system,
        single_file=args.single_file, share_scope=args.share_scope, **options,
    )


if __name__ == "__main__":
    main()
