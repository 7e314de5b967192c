"""CLI with one subcommand per job. Cluster settings come from ``spark-submit``."""

import argparse
import dataclasses
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starsift import serving
from starsift.common.filesystem import read_text
from starsift.common.scratch import temporary_tables
from starsift.common.settings import create_local_table
from starsift.functions.text import Analyzer
from starsift.plans import export, load, merge, reclaim, retag, takeover
from starsift.plans.post_load import post_load, store_statistics
from starsift.plans.publish import ChecksFailed
from starsift.queries.inputs import INPUT_SCHEMAS
from starsift.queries.registry import all_queries
from starsift.schemas import REVIEW_TOPICS, REVIEWS, SERVING_TABLES, TOPIC_RULES
from starsift.sources.dumps import read_lines
from starsift.sources.jdbc import Database
from starsift.sources.rules import InvalidRules, parse_rules, rules_from_table
from starsift.sources.warehouse import Conflict, MissingTable, Warehouse
from starsift.streaming import alerts, ingest, totals

Command = Callable[[Warehouse, Namespace], DataFrame | None]

_SHOW_MAX_ROWS = 40
_SHOW_TRUNCATE_WIDTH = 80
_STREAMING_JOBS = (
    "load",
    "merge",
    "tags",
    "searches",
    "totals",
    "months",
    "topics",
    "spikes",
    "bursts",
)

# Input errors, reported as a plain message without a stack trace.
_EXPECTED_ERRORS = (
    InvalidRules,
    ChecksFailed,
    MissingTable,
    Conflict,
    OSError,
    AnalysisException,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it as Parquet."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"starsift {args.command}").getOrCreate()
    try:
        with temporary_tables(spark):
            _run(spark, args)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(f"starsift {args.command}: {error}") from error


def _run(spark: SparkSession, args: Namespace) -> None:
    if args.command == "query":
        result = all_queries()[args.name](spark, args.folder)
    else:
        result = args.run(Warehouse(spark, args.warehouse), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(_SHOW_MAX_ROWS, _SHOW_TRUNCATE_WIDTH)


def _load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Reload all serving tables from the raw JSON dumps."""
    return load.run_batch(
        warehouse,
        args.reviews,
        args.products,
        parse_rules(warehouse.spark, read_text(warehouse.spark, args.rules)),
        review_names=dict(args.rename_review),
        product_names=dict(args.rename_product),
    )


def _post_load(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Cluster, index, profile and validate the loaded tables."""
    return post_load(warehouse, Analyzer.english())


def _profile(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compute exact row, null and distinct counts for every column."""
    return store_statistics(
        warehouse, {name: warehouse.read(name) for name in args.tables}
    )


def _show(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Read any stored table, such as the rejected lines or a stream's alerts."""
    return warehouse.read(args.table)


def _retag(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Apply a new rule document to all cached reviews."""
    rules_json = read_text(warehouse.spark, args.rules)
    if args.changes_only:
        return retag.merge_rule_change(
            warehouse, parse_rules(warehouse.spark, rules_json)
        )
    return retag.refresh_topics(warehouse, rules_json)


def _replay_edits(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Replay a table of rule edits, resuming where the last run stopped."""
    return retag.replay_rule_edits(warehouse, warehouse.spark.read.parquet(args.edits))


def _merge(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Merge a batch of new and edited reviews into all tables."""
    return merge.merge_feed(warehouse, warehouse.spark.read.parquet(args.feed))


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite tables with their merged changes applied."""
    for table in args.tables:
        warehouse.compact(table)


def _reclaim(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Compact all tables and list the directories that are no longer referenced."""
    return reclaim.reclaim_storage(warehouse)


def _get_database_config(args: Namespace) -> Database:
    database = Database.from_environment()
    if database is None:
        raise SystemExit(f"starsift {args.command}: STARSIFT_JDBC_URL is not set")
    return dataclasses.replace(
        database, connections=args.connections or database.connections
    )


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Export the serving tables, or only the tags, to the database at STARSIFT_JDBC_URL."""
    database = _get_database_config(args)
    for table in SERVING_TABLES:
        if table == REVIEW_TOPICS:
            export.swap_database_topics(warehouse, database)
        elif not args.tags_only:
            df = warehouse.read(table.name).select(*table.columns)
            export.export_table(warehouse, table, df, database)


def _import(warehouse: Warehouse, args: Namespace) -> None:
    """Import the serving tables from the database at STARSIFT_JDBC_URL."""
    takeover.import_from_database(warehouse, _get_database_config(args))


def _export_charts(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Export every product's chart series as JSON to a Parquet directory."""
    reviews = warehouse.read(REVIEWS.name)
    tags = warehouse.read(REVIEW_TOPICS.name)
    return export.export_charts(reviews, tags, args.folder)


def _search_products(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Search the product titles."""
    return serving.find_products(warehouse, args.words, Analyzer.english())


def _search_reviews(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Search the reviews of one or all products."""
    return serving.find_reviews(warehouse, args.words, Analyzer.english(), args.asin)


def _report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Build the product page for one or all products."""
    build_report = serving.page_reviews if args.cards else serving.product_report
    return build_report(
        warehouse, Analyzer.english(), args.asin, args.words, args.topic
    )


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Stream a directory of review JSON files (load) or Parquet feed files (all other jobs)."""
    spark = warehouse.spark
    trigger_interval = args.every
    if args.job == "load":
        source = read_lines(spark.readStream, args.source)
    else:
        source = spark.readStream.schema(INPUT_SCHEMAS["review_feed"]).parquet(
            args.source
        )

    match args.job:
        case "load":
            query = ingest.stream_load_reviews(source, warehouse, trigger_interval)
        case "merge":
            query = ingest.stream_serving_tables(source, warehouse, trigger_interval)
        case "tags":
            initial_rules_table = (
                load.INSTALLED_RULES if args.edits else TOPIC_RULES.name
            )
            rules = rules_from_table(warehouse.read(initial_rules_table))
            empty_edits = create_local_table(spark, [], INPUT_SCHEMAS["rule_edits"])
            edits = spark.read.parquet(args.edits) if args.edits else empty_edits
            query = ingest.stream_tag_topics(
                source, warehouse, rules, edits, trigger_interval
            )
        case "searches":
            if not args.searches:
                raise SystemExit("starsift stream: the searches job needs --searches")
            saved_searches = spark.read.parquet(args.searches)
            analyzer = Analyzer.english()
            query = ingest.stream_search_alerts(
                source, warehouse, saved_searches, analyzer, trigger_interval
            )
        case "totals":
            catalogue = warehouse.read(load.CATALOGUE)
            query = totals.stream_product_totals(
                source, warehouse, catalogue, trigger_interval
            )
        case "months":
            query = totals.stream_monthly_sentiment(source, warehouse, trigger_interval)
        case "topics":
            rules = rules_from_table(warehouse.read(TOPIC_RULES.name))
            query = totals.stream_topic_sentiment(
                source, warehouse, rules, trigger_interval
            )
        case "spikes":
            query = alerts.stream_negative_spikes(source, warehouse, trigger_interval)
        case "bursts":
            query = alerts.stream_reviewer_bursts(source, warehouse, trigger_interval)
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift", description="Product-review analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=[output_parser], help=handler.__doc__
        )
        command.add_argument("warehouse", help="the folder that holds the tables")
        command.set_defaults(run=handler)
        return command

    command = add_command("load", _load)
    command.add_argument("--reviews", required=True, help="JSON-lines files of reviews")
    command.add_argument(
        "--products", required=True, help="JSON-lines files of products"
    )
    command.add_argument(
        "--rules", required=True, help="a JSON object of topics and keywords"
    )
    for dump in ("review", "product"):
        command.add_argument(
            f"--rename-{dump}",
            nargs=2,
            action="append",
            default=[],
            metavar=("FOUND", "USUAL"),
            help=f"read a {dump} field that the dump names differently",
        )

    add_command("post-load", _post_load)
    add_command("profile", _profile).add_argument("tables", nargs="+")
    add_command("show", _show).add_argument("table")
    command = add_command("retag", _retag)
    command.add_argument("rules", help="a JSON object of topics and keywords")
    command.add_argument(
        "--changes-only", action="store_true", help="rematch edited topics only"
    )
    add_command("replay-edits", _replay_edits).add_argument(
        "edits", help="a Parquet table of rule edits"
    )
    add_command("merge", _merge).add_argument(
        "feed", help="a Parquet table of feed messages"
    )
    add_command("compact", _compact).add_argument("tables", nargs="+")
    add_command("reclaim", _reclaim)
    export_command = add_command("export", _export)
    export_command.add_argument(
        "--tags-only", action="store_true", help="swap in new tags only"
    )
    for command in (export_command, add_command("import", _import)):
        command.add_argument(
            "--connections", type=int, help="how many to use per table"
        )
    add_command("charts", _export_charts).add_argument(
        "folder", help="a new or empty folder"
    )

    add_command("find-products", _search_products).add_argument("words")
    command = add_command("find-reviews", _search_reviews)
    command.add_argument("words")
    command.add_argument("--asin", help="search only this product's reviews")
    command = add_command("report", _report)
    command.add_argument("--asin", help="report only on this product")
    command.add_argument("--words", help="list only reviews that hold these words")
    command.add_argument("--topic", help="list only reviews that have this topic")
    command.add_argument(
        "--cards", action="store_true", help="give the listed reviews in full"
    )

    command = add_command("stream", _stream)
    command.add_argument("job", choices=_STREAMING_JOBS)
    command.add_argument("source", help="the folder in which files land")
    command.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    command.add_argument("--edits", help="for tags: a Parquet table of rule edits")
    command.add_argument(
        "--searches", help="for searches: a Parquet table of saved searches"
    )

    command = subparsers.add_parser(
        "query", parents=[output_parser], help="Run a ready-made query."
    )
    command.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    command.add_argument("folder", help="the folder that holds the input tables")
    return parser
