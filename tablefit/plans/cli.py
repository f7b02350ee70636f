"""Command line for the three jobs: profile an export, train a model, score requests.

    python -m tablefit.plans.cli profile --csv <file or folder>
    python -m tablefit.plans.cli train --csv <file or folder> --model <new path> [--linear]
    python -m tablefit.plans.cli score --model <path> --requests <price_requests parquet> --out <new path>

``--lines <parquet>`` in place of ``--csv`` reads a table of stored export lines.
Paths may be on any file system Spark reaches.  The session comes from
``spark-submit`` or the environment; nothing here sets a master.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tablefit.plans import jobs
from tablefit.schema import REQUEST_SCHEMA
from tablefit.sources.csv_lines import read_listing_lines
from tablefit.sources.tables import conform


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv:
        return read_listing_lines(spark, args.csv)
    return spark.read.parquet(args.lines).select("file", "line_no", "line")


def _export_arguments(parser: argparse.ArgumentParser) -> None:
    export = parser.add_mutually_exclusive_group(required=True)
    export.add_argument("--csv", help="CSV export file or folder")
    export.add_argument("--lines", help="Parquet table of export lines")


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    set_aside = jobs.profile_export(_lines(spark, args)).show()
    print(f"lines set aside: {set_aside}")


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    fit = jobs.train_linear_from_export if args.linear else jobs.train_forest_from_export
    trained = fit(spark, _lines(spark, args), args.model)
    print(f"model saved to {trained.path}")


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    requests = conform(spark.read.parquet(args.requests), REQUEST_SCHEMA)
    result = jobs.score_saved_model(
        spark, args.model, requests, f"{args.out}/predictions", f"{args.out}/rejects"
    )
    print(f"scored {result.predictions.count()} requests, set aside {result.rejects.count()}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablefit")
    commands = parser.add_subparsers(dest="command", required=True)
    p = commands.add_parser("profile", help="profile a listing export")
    _export_arguments(p)
    p.set_defaults(run=_profile)
    t = commands.add_parser("train", help="train and save a price model from a listing export")
    _export_arguments(t)
    t.add_argument("--model", required=True)
    t.add_argument("--linear", action="store_true", help="least squares instead of the forest")
    t.set_defaults(run=_train)
    s = commands.add_parser("score", help="score price requests with a saved model")
    s.add_argument("--model", required=True)
    s.add_argument("--requests", required=True)
    s.add_argument("--out", required=True)
    s.set_defaults(run=_score)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tablefit-{args.command}").getOrCreate()
    args.run(spark, args)


if __name__ == "__main__":
    main()
