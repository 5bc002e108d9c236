"""Command-line entry to the end-to-end jobs, for ``spark-submit``.

    spark-submit charstats/cli.py two-pass INPUT OUTPUT [--reducers N] [--format text|parquet]
    python -m charstats two-pass INPUT OUTPUT          (the same, in a local session)
    spark-submit charstats/cli.py partials INPUT OUTPUT [--dense] [--reducers N]
    spark-submit charstats/cli.py tuples INPUT OUTPUT
    spark-submit charstats/cli.py whole-files INPUT
    spark-submit charstats/cli.py bytes INPUT

Reports are written below OUTPUT (which must not exist) or printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from charstats.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="charstats", description="Letter-frequency jobs over text files.")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("two-pass", "partials", "tuples"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        p.add_argument("--format", default="text", choices=["text", "parquet"])
        if name != "tuples":
            p.add_argument("--reducers", type=int, default=1)
        if name == "partials":
            p.add_argument("--dense", action="store_true")
    for name, formats, default in (("whole-files", ["text", "parquet"], "text"), ("bytes", ["binary", "parquet"], "binary")):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("--format", default=default, choices=formats)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"charstats-{args.job}").getOrCreate()
    if args.job == "two-pass":
        jobs.two_pass_share_report(spark, args.input, args.output, args.reducers, input_format=args.format)
    elif args.job == "partials":
        jobs.split_partials_share_report(spark, args.input, args.output, args.reducers, dense=args.dense, input_format=args.format)
    elif args.job == "tuples":
        jobs.rdd_share_outputs(spark, args.input, args.output, input_format=args.format)
    elif args.job == "whole-files":
        jobs.whole_file_counts_report(spark, args.input, input_format=args.format)
    else:
        jobs.byte_scan_share_report(spark, args.input, input_format=args.format)


if __name__ == "__main__":
    main()
