"""Command-line interface. Flags take precedence over environment variables set by a scheduler."""

import argparse
import logging
import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from trueup import catalog
from trueup.database.connection import Database
from trueup.database.recalculation import recalculate_database
from trueup.jobs.cleanup import clean_up
from trueup.jobs.live_cleanup import clean_up_live
from trueup.jobs.schedule import RECALCULATIONS, scheduled_run
from trueup.models.drift_risk import drift_risks
from trueup.options import Options
from trueup.session import get_spark_session
from trueup.sources.store import VersionedStore
from trueup.streaming.runner import TriggerOptions

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _parse_options(args: argparse.Namespace, **defaults: str) -> Options:
    """Merge defaults, the environment and flags, whose ``dest`` is their environment variable."""
    flags = {name: value for name, value in vars(args).items() if value is not None}
    return Options.from_environment({**defaults, **os.environ, **flags})


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    jobs = args.only or list(RECALCULATIONS)
    return scheduled_run(
        spark, args.input, args.output, _parse_options(args), jobs=jobs
    )


def _cmd_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    database = Database.from_environment(spark, os.environ)
    options = _parse_options(args, DATABASE_NAME=database.name)
    jobs = args.only or list(RECALCULATIONS)
    return recalculate_database(database, args.output, options, jobs=jobs)


def _cmd_cleanup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return clean_up(
        spark, args.input, args.output, _parse_options(args), delete=args.delete
    ).stale


def _cmd_live_cleanup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    source = args.input or Database.from_environment(spark, os.environ)
    return clean_up_live(
        spark, source, args.output, _parse_options(args), delete=args.delete
    )


def _cmd_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return catalog.JOBS[args.name](spark, args.input, args.output, _parse_options(args))


def _cmd_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return drift_risks(spark, args.input, args.output, _parse_options(args))


def _cmd_rehearse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return catalog.SIMULATIONS[args.name](spark, args.input, args.output)


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return catalog.REPORTS[args.name](spark, args.input)


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    trigger_options = TriggerOptions(args.files_per_batch, args.interval)
    return catalog.STREAMS[args.name](spark, args.input, args.output, trigger_options)


def _read(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = VersionedStore(spark, args.store)
    version = store.latest() if args.version is None else store.version(args.version)
    return version.read(args.table)


def _cmd_history(spark: SparkSession, args: argparse.Namespace) -> None:
    for version in VersionedStore(spark, args.store).history(args.versions):
        print(version.number, version.label, ",".join(version.written), sep="\t")


def _cmd_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in VersionedStore(spark, args.store).unused_folders(args.versions):
        print(folder)


def _add_input_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--input", required=True, help="folder with one <table>.parquet per table"
    )


def _add_output_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", required=True, help="folder that results are committed to"
    )


def _add_option_args(command: argparse.ArgumentParser) -> None:
    boolean_flags = (
        (
            "--dry-run",
            "DRY_RUN",
            "true",
            "report and publish metrics, but change no table",
        ),
        ("--no-metrics", "ENABLE_METRICS", "false", "publish no metrics"),
        (
            "--from-input",
            "FROM_INPUT",
            "true",
            "ignore the tables that earlier runs committed",
        ),
    )
    for flag, env_var, value, help_text in boolean_flags:
        command.add_argument(
            flag, dest=env_var, action="store_const", const=value, help=help_text
        )
    command.add_argument(
        "--run-id", dest="RUN_ID", help="a retry under one id repeats no work"
    )
    command.add_argument(
        "--run-time", dest="RUN_TIME", help="ISO 8601 time to stamp rows with"
    )


def _add_job_filter_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--only", action="append", choices=RECALCULATIONS, help="just this job"
    )


def _add_store_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument("store", help="a folder directly under an output folder")


def _add_versions_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--versions", type=int, default=30, help="how many recent versions"
    )


def _add_result_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    command.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder"
    )


def _make_name_arg_adder(
    registry: Mapping[str, Callable],
) -> Callable[[argparse.ArgumentParser], None]:
    def add_name_arg(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "name", choices=registry, metavar="NAME", help="one of those below"
        )
        command.formatter_class = argparse.RawDescriptionHelpFormatter
        command.epilog = "\n".join(
            f"{name}\n    {function.__doc__.splitlines()[0]}"
            for name, function in registry.items()
        )

    return add_name_arg


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "trueup", description="Keep stored totals true to the facts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, help_text: str, *arg_adders: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(run=handler)
        for add_args in arg_adders:
            add_args(command)
        return command

    io_args = (_add_input_arg, _add_output_arg, _add_result_args)
    job_args = (*io_args, _add_option_args)
    add_command(
        "run",
        _cmd_run,
        "recalculate the counters and the storage totals",
        *job_args,
        _add_job_filter_arg,
    )
    add_command(
        "database",
        _cmd_database,
        "do the same in the database that CONNECTION_STRING names",
        *(_add_output_arg, _add_result_args, _add_option_args, _add_job_filter_arg),
    )
    cleanup_parser = add_command(
        "cleanup",
        _cmd_cleanup,
        "list the counters at zero that have no images",
        *job_args,
    )
    cleanup_parser.add_argument("--delete", action="store_true", help="delete them too")
    live_cleanup_parser = add_command(
        "live-cleanup",
        _cmd_live_cleanup,
        "do the same while the application writes; reuse a run id to delete just what it listed",
        *(_add_output_arg, _add_result_args, _add_option_args),
    )
    source_group = live_cleanup_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", help="folder with one <table>.parquet per table"
    )
    source_group.add_argument(
        "--database", action="store_true", help="use that of CONNECTION_STRING"
    )
    live_cleanup_parser.add_argument(
        "--delete", action="store_true", help="delete those that are still at zero"
    )
    add_command(
        "job",
        _cmd_job,
        "run any batch job",
        _make_name_arg_adder(catalog.JOBS),
        *job_args,
    )
    add_command(
        "report",
        _cmd_report,
        "run a report",
        _make_name_arg_adder(catalog.REPORTS),
        _add_input_arg,
        _add_result_args,
    )
    stream_parser = add_command(
        "stream",
        _cmd_stream,
        "run a stream",
        _make_name_arg_adder(catalog.STREAMS),
        *io_args,
    )
    stream_parser.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=TriggerOptions.files_per_batch,
        metavar="N",
    )
    add_command(
        "score",
        _cmd_score,
        "score the stored spaces with the saved drift risk model",
        *io_args,
    )
    add_command(
        "rehearse",
        _cmd_rehearse,
        "run a drill or a replay",
        _make_name_arg_adder(catalog.SIMULATIONS),
        *io_args,
    )
    read_parser = add_command(
        "read", _read, "read a committed table", _add_store_arg, _add_result_args
    )
    read_parser.add_argument("table")
    read_parser.add_argument(
        "--version", type=int, help="as of this version, not the latest"
    )
    add_command(
        "history",
        _cmd_history,
        "list the recent versions of a store",
        _add_store_arg,
        _add_versions_arg,
    )
    add_command(
        "unused",
        _cmd_unused,
        "list folders no recent version needs",
        _add_store_arg,
        _add_versions_arg,
    )
    return parser


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
        df = df.sparkSession.read.parquet(args.save)
    if args.show:
        df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trueup").setLevel(logging.INFO)
    spark = get_spark_session(SparkSession.builder.appName(f"trueup {args.command}"))
    try:
        result_df = args.run(spark, args)
        if result_df is not None:
            _output_result(result_df, args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
