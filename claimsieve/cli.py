"""Rank healthcare providers by fraud risk from paid claim lines."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimsieve.catalog import discover_queries
from claimsieve.detectors.settings import STANDARD_SETTINGS, Settings, validate_settings
from claimsieve.functions.dates import YEARLY_HOLIDAYS
from claimsieve.operators.staging import scratch_scope
from claimsieve.plans.hybrid import rank_delivery, run_hybrid
from claimsieve.plans.refresh import RankingStore
from claimsieve.plans.years import YEAR_COLUMN, run_yearly
from claimsieve.schemas import TABLE_SCHEMAS, to_ddl
from claimsieve.scoring.totals import top_suspects
from claimsieve.session import build_session
from claimsieve.sources.deliveries import load_folder, read_delivery
from claimsieve.sources.exports import FORMATS, read_claims
from claimsieve.sources.store import get_latest_version_path, publish


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimsieve").setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.command == "locate":
        print(_resolve_current_dir(spark, args.path))
    else:
        with scratch_scope(spark):
            args.job(spark, args).show(truncate=60)


def _resolve_current_dir(spark: SparkSession, path: str) -> str:
    version_path = get_latest_version_path(spark, path)
    if version_path is None:
        raise SystemExit(f"Nothing has been published under {path}")
    return version_path.removeprefix("file:")


def _rank(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    ranking = run_hybrid(
        spark,
        args.claims,
        args.settings,
        args.output,
        format=args.format,
        year=args.year,
    )
    return top_suspects(ranking).orderBy("risk_rank")


def _rank_delivery(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines = read_delivery(spark, args.delivery, args.format)
    ranking = rank_delivery(lines, args.year, args.output, args.settings)
    return top_suspects(ranking).orderBy("risk_rank")


def _rank_years(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    ranking = run_yearly(
        spark,
        args.claims,
        args.settings,
        args.holidays,
        args.output,
        format=args.format,
    )
    return ranking.where("risk_rank <= 5").orderBy(YEAR_COLUMN, "risk_rank")


def _store_ranking(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    claims = read_claims(spark, args.claims, args.format)
    ranking = RankingStore(spark, args.output).create(claims, args.settings)
    return top_suspects(ranking).orderBy("risk_rank")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    corrections = spark.read.schema(to_ddl(TABLE_SCHEMAS["visit_corrections"])).parquet(
        args.corrections
    )
    rank_changes = RankingStore(spark, args.store).refresh(corrections)
    return rank_changes.groupBy("movement").count()


def _load_delivery(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_folder(spark, args.delivery, args.output).groupBy("status").count()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = discover_queries()[args.name]
    takes_output = "output" in inspect.signature(query).parameters
    result = (
        query(spark, args.data_dir, args.output)
        if takes_output
        else query(spark, args.data_dir)
    )
    return publish(result, f"{args.output}/result") if args.output else result


def _parse_settings_file(path: str) -> Settings:
    try:
        settings = json.loads(Path(path).read_text("utf-8"))
        validate_settings(settings)
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from None
    return settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimsieve", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    rank_parser = subparsers.add_parser(
        "rank", help="rank the providers in a claims export"
    )
    rank_parser.add_argument("claims", help="a file or folder of claims")
    rank_parser.add_argument(
        "--year", type=int, help="only score treatments of this year"
    )
    rank_parser.set_defaults(job=_rank)

    delivery_parser = subparsers.add_parser(
        "rank-delivery", help="load delivered files and rank one year"
    )
    delivery_parser.add_argument(
        "delivery", help="a folder of CSV files, or a Parquet table of their lines"
    )
    delivery_parser.add_argument(
        "year", type=int, help="the year of treatment to score"
    )
    delivery_parser.set_defaults(job=_rank_delivery)

    years_parser = subparsers.add_parser(
        "rank-years", help="rank every treatment year on its own"
    )
    years_parser.add_argument("claims", help="a file or folder of claims")
    years_parser.add_argument(
        "--holidays",
        type=lambda text: text.split(","),
        default=YEARLY_HOLIDAYS,
        help="dates and days of every year, as in --holidays=2017-04-17,--12-25",
    )
    years_parser.set_defaults(job=_rank_years)

    store_parser = subparsers.add_parser(
        "store-ranking", help="rank, and keep what a refresh needs"
    )
    store_parser.add_argument("claims", help="a file or folder of claims")
    store_parser.set_defaults(job=_store_ranking)

    refresh_parser = subparsers.add_parser(
        "refresh", help="apply visit corrections to a stored ranking"
    )
    refresh_parser.add_argument(
        "corrections", help="a Parquet file or folder of visit corrections"
    )
    refresh_parser.add_argument("store", help="the output folder of store-ranking")
    refresh_parser.set_defaults(job=_refresh)

    load_parser = subparsers.add_parser(
        "load", help="load a folder of CSV files, tracing every line"
    )
    load_parser.add_argument("delivery", help="a folder of CSV files")
    load_parser.add_argument(
        "output", help="the folder for the claims and the rejected lines"
    )
    load_parser.set_defaults(job=_load_delivery)

    for subparser in (rank_parser, delivery_parser, years_parser, store_parser):
        subparser.add_argument(
            "output", help="the folder for the hit list and the ranking"
        )
        subparser.add_argument("--format", choices=FORMATS, default="parquet")
        subparser.add_argument(
            "--settings",
            type=_parse_settings_file,
            default=STANDARD_SETTINGS,
            help="a JSON file with the detectors, their options and their weights",
        )

    query_parser = subparsers.add_parser(
        "query", help="run one named query over a data folder"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "data_dir", help="the folder with claims.parquet and the other tables"
    )
    query_parser.add_argument(
        "--output", help="the folder for the result and the query's own tables"
    )
    query_parser.set_defaults(job=_run_query)

    locate_parser = subparsers.add_parser(
        "locate", help="print the folder of a table's current files"
    )
    locate_parser.add_argument("path", help="where an export or a result was written")

    subparsers.add_parser("list", help="list the named queries")
    return parser
