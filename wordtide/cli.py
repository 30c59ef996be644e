"""Count the words of message streams, and look after the tables and offsets that this leaves behind."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.plans import discover_queries
from wordtide.schemas import JOB_SETTINGS_SCHEMA, MESSAGES_SCHEMA, POSITION_STORE_SCHEMA
from wordtide.session import build_session
from wordtide.settings import (
    DEFAULT_INTERVAL_SECONDS,
    JobSettings,
    SettingsError,
    Subscription,
)
from wordtide.sinks.export import export_daily_totals
from wordtide.sinks.versioned import publish
from wordtide.sources import kafka
from wordtide.sources.files import stream_parquet
from wordtide.sources.position_store import load_positions
from wordtide.streaming.archive import MessageArchive
from wordtide.streaming.dedup import DeduplicatedCounts
from wordtide.streaming.deployments import DeploymentRunner
from wordtide.streaming.dumps import DumpIngest, DumpWordCount
from wordtide.streaming.live import create_deployed_job, start_live_query
from wordtide.streaming.positions import OffsetCommitter
from wordtide.streaming.senders import KeySessions, LatestPerKeyCounts
from wordtide.streaming.totals import HeavyHitters, TopicLeaderboard, WordTotals
from wordtide.streaming.upkeep import (
    compact_committed_batches,
    backfill_missing_batches,
    get_uncompacted_entries,
)
from wordtide.streaming.windows import EventMinuteCounts, SlidingWindowCounts
from wordtide.streaming.word_count import WordCountJob

log = logging.getLogger(__name__)

EXIT_SUCCESS = 0
EXIT_FAILURE = 1

STREAM_JOBS = {
    "archive": MessageArchive,
    "deduplicated-counts": DeduplicatedCounts,
    "event-minute-counts": EventMinuteCounts,
    "heavy-words": HeavyHitters,
    "key-sessions": KeySessions,
    "latest-per-key-counts": LatestPerKeyCounts,
    "leaderboard": TopicLeaderboard,
    "positions": OffsetCommitter,
    "sliding-counts": SlidingWindowCounts,
    "totals": WordTotals,
}
LOAD_JOBS = {"messages": DumpIngest, "counts": DumpWordCount}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 1 if the settings are invalid or the job fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wordtide").setLevel(logging.INFO)
    try:
        options.command(options)
    except SettingsError as error:
        print(error, file=sys.stderr)
        return EXIT_FAILURE
    except Exception:
        log.exception("the job failed")
        return EXIT_FAILURE
    return EXIT_SUCCESS


def _run(options: argparse.Namespace) -> None:
    settings = JobSettings(
        options.brokers,
        options.topics,
        options.database,
        options.table,
        **_get_trigger_options(options),
    )
    spark = _create_subscription_session(options, settings)
    saved_positions = (
        load_positions(spark.read.schema(POSITION_STORE_SCHEMA).parquet(options.store))
        if options.store
        else None
    )
    job = create_deployed_job(
        spark,
        settings.database,
        settings.table,
        options.state_dir,
        topics=settings.topic_names,
        initial_positions=saved_positions,
        record_reads=bool(options.log_dir),
        plain=options.plain,
    )
    if options.view:
        job.counts.create_view(options.view, ["word", "count"])
    if options.log_dir:
        job.drain(_read_log_stream(spark, options.log_dir, settings))
    else:
        start_live_query(
            job, kafka.KafkaSource(spark, settings), settings.interval_seconds
        ).awaitTermination()


def _run_all(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    runner = DeploymentRunner(
        spark,
        options.state_dir,
        spark.read.schema(JOB_SETTINGS_SCHEMA).parquet(options.settings),
    )
    outcomes = runner.run(stream_parquet(spark, options.log_dir, MESSAGES_SCHEMA))
    for name, outcome in sorted(outcomes.items()):
        print(f"{name}: {outcome.status}")
    if unsuccessful := sorted(
        name for name, outcome in outcomes.items() if outcome.status != "ok"
    ):
        raise RuntimeError(f"refused or failed: {unsuccessful}")


def _follow(options: argparse.Namespace) -> None:
    subscription = Subscription(
        options.brokers, options.topics, **_get_trigger_options(options)
    )
    if STREAM_JOBS[options.job] is EventMinuteCounts and not options.log_dir:
        raise SettingsError(
            "this job compares the sender's time with the arrival, but a broker's record has only one"
        )
    spark = _create_subscription_session(options, subscription)
    job = STREAM_JOBS[options.job](spark, options.state_dir)
    if options.log_dir:
        job.drain(_read_log_stream(spark, options.log_dir, subscription))
    else:
        records_df = kafka.open_stream(
            spark, kafka.build_stream_options(subscription, options.start)
        )
        job.start(
            kafka.to_messages(records_df), subscription.interval_seconds
        ).awaitTermination()


def _load(options: argparse.Namespace) -> None:
    LOAD_JOBS[options.job](_create_session(options), options.state_dir).load(
        options.landing_dir
    )


def _backfill(options: argparse.Namespace) -> None:
    job = _build_offline_job(options)
    batch_filter = col("batch_id").between(*options.batches)
    messages_df = _read_historical_messages(
        options, get_uncompacted_entries(job).filter(batch_filter)
    )
    log.info(
        "backfilled %d rows",
        backfill_missing_batches(job, messages_df, batch_filter).count(),
    )


def _compact(options: argparse.Namespace) -> None:
    job = _build_offline_job(options)
    compact_committed_batches(
        job, _read_historical_messages(options, get_uncompacted_entries(job))
    )


def _export(options: argparse.Namespace) -> None:
    log.info(
        "exported %d records",
        export_daily_totals(
            _build_offline_job(options).stored_counts(), options.output
        ).count(),
    )


def _build_offline_job(options: argparse.Namespace) -> WordCountJob:
    return create_deployed_job(
        _create_session(options), options.database, options.table, options.state_dir
    )


def _read_historical_messages(
    options: argparse.Namespace, ledger_df: DataFrame
) -> DataFrame:
    spark = ledger_df.sparkSession
    if options.log_dir:
        return spark.read.schema(MESSAGES_SCHEMA).parquet(options.log_dir)
    if ledger_df.filter(col("from_offset") < col("until_offset")).isEmpty():
        return spark.createDataFrame([], MESSAGES_SCHEMA)
    return kafka.fetch_ranges(options.brokers, ledger_df)


def _run_query(options: argparse.Namespace) -> None:
    result_df = discover_queries()[options.name](
        _create_session(options), options.data_dir
    )
    if options.output:
        log.info(
            "published %d rows to %s",
            publish(result_df, options.output).count(),
            options.output,
        )
    else:
        result_df.show(truncate=60)


def _list_queries(_options: argparse.Namespace) -> None:
    for name, query_fn in sorted(discover_queries().items()):
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        options.master,
        {"spark.sql.catalogImplementation": "hive"} if options.hive else {},
    )


def _create_subscription_session(
    options: argparse.Namespace, subscription: Subscription
) -> SparkSession:
    """Create a Spark session, validating the topics first when reading from Kafka."""
    if not options.log_dir:
        log.info("subscribing to %s", kafka.topic_list(subscription))
    return _create_session(options)


def _get_trigger_options(options: argparse.Namespace) -> dict[str, int | None]:
    return {
        "interval_seconds": options.interval,
        "max_messages_per_batch": options.max_messages,
    }


def _read_log_stream(
    spark: SparkSession, log_dir: str, subscription: Subscription
) -> DataFrame:
    return stream_parquet(spark, log_dir, MESSAGES_SCHEMA).filter(
        col("topic").isin(subscription.topic_names)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wordtide",
        description=__doc__,
        fromfile_prefix_chars="@",
        epilog="@FILE reads one argument per line.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--master",
            help="Spark master, such as local[4]; leave it out under spark-submit",
        )
        subparser.add_argument(
            "--hive",
            action="store_true",
            help="keep databases and tables in the Hive metastore",
        )
        return subparser

    run = add_command("run", _run, "count the words of broker topics into a table")
    _add_source_options(run)
    _add_table_options(run)
    output_group = run.add_mutually_exclusive_group()
    output_group.add_argument(
        "--view",
        help="also offer the table under this name with just the columns word and count",
    )
    output_group.add_argument(
        "--plain",
        action="store_true",
        help="append to a two-column table; a crash may double a batch",
    )
    run.add_argument(
        "--store",
        help="Parquet export of a key/value store with the positions for a first start",
    )

    run_all = add_command(
        "run-all",
        _run_all,
        "run a table of deployments on the new files of a captured log",
    )
    run_all.add_argument(
        "--settings",
        required=True,
        help="Parquet table of job_name, brokers, topics and db_name",
    )
    run_all.add_argument("--log-dir", required=True, help="folder of the captured log")

    follow = add_command(
        "follow", _follow, "keep another table current from the same topics"
    )
    follow.add_argument("job", choices=STREAM_JOBS)
    follow.add_argument(
        "--start",
        choices=["earliest", "latest"],
        default="latest",
        help="where a first run begins",
    )
    _add_source_options(follow)

    load = add_command(
        "load",
        _load,
        "load the new JSON files of a folder as messages or as word counts",
    )
    load.add_argument("job", choices=LOAD_JOBS)
    load.add_argument(
        "--landing-dir", required=True, help="folder where the exported files land"
    )

    for stateful_parser in (run_all, follow, load):
        stateful_parser.add_argument(
            "--state-dir",
            required=True,
            help="folder for the job's checkpoint and tables",
        )

    backfill = add_command(
        "backfill",
        _backfill,
        "append the batches that a job's ledger records but its table lacks",
    )
    backfill.add_argument(
        "--batches",
        required=True,
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="ids to check",
    )
    compact = add_command(
        "fold",
        _compact,
        "check a stopped job's batches against a recount and merge them into few files",
    )
    for maintenance_parser in (backfill, compact):
        _add_table_options(maintenance_parser, required=True)
        source_group = maintenance_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--brokers", help="fetch the messages from these brokers"
        )
        source_group.add_argument(
            "--log-dir", help="read the messages from this captured log or archive"
        )

    export = add_command(
        "export", _export, "write a job's daily word totals as CSV files"
    )
    _add_table_options(export, required=True)
    export.add_argument(
        "--output", required=True, help="folder that gets one subfolder per day"
    )

    query = add_command(
        "query", _run_query, "run a ready-made query on a folder of tables"
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="see 'wordtide list'",
    )
    query.add_argument(
        "--data-dir",
        required=True,
        help="the folder that holds the NAME.parquet tables",
    )
    query.add_argument(
        "--output",
        help="publish the result as a new version under this path instead of showing it",
    )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def _add_source_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--brokers", help="broker addresses as host:port, separated by commas"
    )
    command.add_argument("--topics", help="topic names, separated by white space")
    command.add_argument(
        "--interval",
        type=int,
        default=DEFAULT_INTERVAL_SECONDS,
        help="seconds per batch (default: %(default)s)",
    )
    command.add_argument(
        "--max-messages",
        type=int,
        help="the most messages that one batch takes from the broker",
    )
    command.add_argument(
        "--log-dir",
        help="instead of the broker, read the new files of this captured log, and stop",
    )


def _add_table_options(
    command: argparse.ArgumentParser, required: bool = False
) -> None:
    command.add_argument(
        "--database", required=required, help="the database that holds the counts table"
    )
    command.add_argument(
        "--table",
        default=JobSettings.table,
        help="the counts table (default: %(default)s)",
    )
    command.add_argument(
        "--state-dir",
        help="folder for checkpoint and ledger (default: under spark.checkpoint.dir)",
    )
