"""Run the motor-race data jobs. Folders may lie on any file system that Spark can reach."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lapwright.analysis import scenarios, winners
from lapwright.catalog import QUERIES
from lapwright.gold import publishing
from lapwright.gold.star import StarSchema
from lapwright.landing.bronze import BronzeFolder
from lapwright.landing.plan import landing_plan
from lapwright.landing.sessions import land_sessions
from lapwright.ml import dataset
from lapwright.ml.features import TEST_SEASONS
from lapwright.ml.models import GRID
from lapwright.ml.training import Setup
from lapwright.operators.checks import CheckFailed
from lapwright.operators.frames import union_all
from lapwright.plans import (
    analysis_report,
    bronze_to_gold,
    responses_to_silver,
    win_model,
)
from lapwright.quality import profiles
from lapwright.runtime import session_builder
from lapwright.silver import loading, maintenance
from lapwright.silver.datasets import DATASETS
from lapwright.sources.documents import read_document_files
from lapwright.sources.files import Folder, write_report, write_table
from lapwright.sources.tables import LOGICAL_KEYS, Silver, read_table, table_path
from lapwright.streaming import batches, driver_pace, lap_pages, page_progress, results

# Maps each streaming job name to its module and the source table it reads from the inbox.
STREAMS = {
    "laps": (lap_pages, "api_pages"),
    "progress": (page_progress, "api_pages"),
    "results": (results, "bronze_documents"),
    "pace": (driver_pace, "lap_times"),
}

_FOLDER_HELP = {
    "inputs": "folder of input tables",
    "lake": "folder that holds bronze, silver and gold",
    "silver": "folder of the six silver tables",
    "gold": "folder of the published star schema",
    "model": "folder of a saved model",
    "inbox": "folder in which Parquet files arrive",
    "output": "folder to write into",
}


def _open_bronze(spark: SparkSession, args: Namespace) -> BronzeFolder:
    return BronzeFolder(spark, f"{args.lake}/bronze")


def _read_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the lake's bronze documents, plus any supplied in the inputs as a table, a folder of JSON files, or both."""
    extra_sources = []
    if Folder(spark, table_path(args.inputs, "bronze_documents")).has():
        extra_sources.append(read_table(spark, args.inputs, "bronze_documents"))
    if Folder(spark, args.inputs).has("documents"):
        extra_sources.append(read_document_files(spark, f"{args.inputs}/documents"))
    return _open_bronze(spark, args).read(*extra_sources)


def _plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """list the documents that are still to be fetched"""
    return write_table(
        landing_plan(_read_documents(spark, args), args.circuit),
        table_path(args.lake, "landing_plan"),
    )


def _land(spark: SparkSession, args: Namespace) -> DataFrame:
    """turn logged responses, and optionally timing sessions, into bronze documents"""
    bronze = _open_bronze(spark, args)
    reports = [
        responses_to_silver.land_responses(
            read_table(spark, args.inputs, "api_pages"),
            _read_documents(spark, args),
            bronze,
        )
    ]
    if args.sessions:
        expected_events = read_table(spark, args.inputs, "expected_events")
        reports.append(
            land_sessions(
                Silver.open(spark, args.inputs),
                expected_events,
                _read_documents(spark, args),
                bronze,
            )
        )
    report = write_table(union_all(reports), table_path(args.lake, "landing_report"))
    return report.groupBy("dataset", "status").count().orderBy("dataset", "status")


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """load bronze documents into silver tables"""
    expected_events = read_table(spark, args.inputs, "expected_events")
    return loading.load_all(
        _read_documents(spark, args),
        expected_events,
        f"{args.lake}/silver",
        args.datasets,
    )


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """run the whole chain from bronze to gold"""
    expected_events = read_table(spark, args.inputs, "expected_events")
    gold = bronze_to_gold.run(
        _read_documents(spark, args),
        expected_events,
        args.lake,
        args.start_at,
        args.warnings,
    )
    return publishing.summarize_table_sizes(gold)


def _gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """check and publish the star schema from existing silver tables"""
    return publishing.summarize_table_sizes(
        publishing.publish(
            StarSchema(Silver.open(spark, args.silver)), args.output, args.warnings
        )
    )


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """merge landed and re-timed races into the stored silver tables, and republish the star schema"""
    expected_events = read_table(spark, args.inputs, "expected_events")
    return publishing.summarize_table_sizes(
        bronze_to_gold.refresh(
            _read_documents(spark, args), expected_events, args.lake, args.warnings
        )
    )


def _adopt(spark: SparkSession, args: Namespace) -> DataFrame:
    """store existing silver tables in the lake by season, as the history that 'refresh' merges into"""
    maintenance.write_by_season(Silver.open(spark, args.silver), f"{args.lake}/silver")
    return profiles.table_coverage(Silver.open(spark, f"{args.lake}/silver").tables())


def _consolidate(spark: SparkSession, args: Namespace) -> DataFrame:
    """merge each silver table's season folders into one table"""
    return maintenance.consolidate(spark, args.silver, args.output, args.dataset)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """write all tables of the historical analysis"""
    silver = Silver.open(spark, args.silver)
    if args.circuit:
        silver = silver.at_circuit(args.circuit)
    return analysis_report.run(silver, args.output, args.seasons, args.sections)


def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """compare drivers with the winner of each of their races"""
    gold = publishing.read_tables(spark, args.gold, dataset.GOLD_SOURCES)
    comparison = winners.compare_with_race_winner(dataset.from_gold(gold), args.name)
    write_report(comparison, args.output, "driver_vs_race_winner")
    return comparison


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """score hypothetical combinations of grid slot, pace and pit time"""
    input_scenarios = spark.read.csv(args.scenarios, header=True, inferSchema=True)
    return write_table(
        scenarios.score(input_scenarios), table_path(args.output, "scenario_scores")
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """build the model dataset, compare models, and save the final forest"""
    param_grid = GRID if args.search else ()
    setup = Setup(args.partitions, args.max_deep_rows)
    return win_model.run(
        spark,
        args.gold,
        args.output,
        args.test_seasons,
        args.circuit,
        param_grid,
        final=None,
        setup=setup,
    )


def _predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """score the races of some seasons with a saved model"""
    gold = publishing.read_tables(spark, args.gold, dataset.GOLD_SOURCES)
    return win_model.score(
        win_model.build_scoring_dataset(gold, args.seasons), args.model, args.output
    )


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """keep a table current from the files that arrive in a folder"""
    job, table = STREAMS[args.job]
    input_stream = batches.read_inbox(spark, args.inbox, table, args.files_per_batch)
    static_tables = (
        [read_table(spark, args.silver, "pit_stops")] if job is driver_pace else []
    )
    job.start(
        input_stream, *static_tables, args.output, args.interval
    ).awaitTermination()
    return job.read(spark, args.output)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a single query; 'query --help' lists them"""
    result = QUERIES[args.name](spark, args.inputs)
    return (
        write_table(result, table_path(args.output, args.name))
        if args.output
        else result
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``args.run``."""
    parser = argparse.ArgumentParser(prog="lapwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *folders: str, **options
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **options
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        return subparser

    circuit_options = {"help": "keep the races at this circuit_id only"}
    warnings_options = {
        "nargs": "*",
        "default": publishing.DEFAULT_WARNING_CHECKS,
        "help": "checks that don't block publication",
    }

    add_command("plan", _plan, "inputs", "lake").add_argument(
        "--circuit", **circuit_options
    )
    land = add_command("land", _land, "inputs", "lake")
    land.add_argument(
        "--sessions",
        action="store_true",
        help="also land the inputs' tyre and weather records",
    )
    load = add_command("load", _load, "inputs", "lake")
    load.add_argument("--datasets", nargs="+", choices=DATASETS, default=list(DATASETS))
    build = add_command("build", _build, "inputs", "lake")
    build.add_argument(
        "--start-at", choices=bronze_to_gold.STAGES, default=bronze_to_gold.STAGES[0]
    )
    build.add_argument("--warnings", **warnings_options)
    add_command("gold", _gold, "silver", "output").add_argument(
        "--warnings", **warnings_options
    )
    add_command("adopt", _adopt, "silver", "lake")
    add_command("refresh", _refresh, "inputs", "lake").add_argument(
        "--warnings", **warnings_options
    )
    add_command("consolidate", _consolidate, "silver", "output").add_argument(
        "--dataset", choices=LOGICAL_KEYS
    )

    report = add_command("report", _report, "silver", "output")
    report.add_argument("--seasons", nargs="+", type=int)
    report.add_argument(
        "--sections",
        nargs="+",
        choices=analysis_report.SECTIONS,
        default=analysis_report.SECTIONS,
    )
    report.add_argument("--circuit", **circuit_options)
    add_command("compare", _compare, "gold", "output").add_argument(
        "--name", help="keep drivers whose name contains this"
    )
    score = add_command("score", _score, "output")
    score.add_argument(
        "scenarios", help="CSV with the columns grid, pace_pct and pit_median_seconds"
    )

    train = add_command("train", _train, "gold", "output")
    train.add_argument("--test-seasons", nargs="+", type=int, default=TEST_SEASONS)
    train.add_argument(
        "--search", action="store_true", help="choose the settings by grid search"
    )
    train.add_argument("--circuit", **circuit_options)
    train.add_argument(
        "--partitions",
        type=int,
        default=Setup.partitions,
        help="least tasks per fit; part of the seed",
    )
    train.add_argument(
        "--max-deep-rows",
        type=int,
        default=Setup.max_deep_rows,
        help="rows for fully grown trees",
    )
    predict = add_command("predict", _predict, "model", "gold", "output")
    predict.add_argument("--seasons", nargs="+", type=int, required=True)

    stream = add_command("stream", _stream, "inbox", "output")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--silver", help="folder that holds pit_stops, which the pace job needs"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it, the job ends once it has caught up",
    )

    query_help = "\n".join(
        f"  {name:32}{query.__doc__}" for name, query in QUERIES.items()
    )
    query = add_command(
        "query",
        _query,
        "inputs",
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--output", help="folder to write the whole result into")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the first rows of its result. Return exit code 1 on failed checks or missing inputs."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "stream" and args.job == "pace" and not args.silver:
        parser.error("the pace job needs --silver")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = session_builder(f"lapwright {args.command}").getOrCreate()
    try:
        args.run(spark, args).show(70, truncate=40)
    except (CheckFailed, AnalysisException) as error:
        print(f"lapwright {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
