"""Command-line interface: ``python -m duetide JOB --source FOLDER [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from duetide.catalog import AREAS, JOBS, Job
from duetide.config import EXTENSION_POLICIES, Settings, today
from duetide.plans.chat.endpoint import ChatEndpoint
from duetide.plans.chat.export import CSV_WRITER_OPTIONS
from duetide.plans.chat.model_calls import ChatModel
from duetide.session import build_session
from duetide.sources.outputs import Output
from duetide.streaming.runner import Pace

_WRITER_OPTIONS_BY_FORMAT = {
    "parquet": {},
    "csv": {**CSV_WRITER_OPTIONS, "header": "true"},
    "json": {"ignoreNullFields": "false"},
}

_CHAT_LIMITS = ("tasks", "requests_per_task", "requests_per_wave")

# Options passed through to the job unchanged, mapped to their argparse settings.
_PASSTHROUGH_OPTIONS = {
    "output": {
        "help": "folder for the tables or files the job keeps; default: scratch space"
    },
    "config_name": {"help": "name of the stored prompt config"},
    "config_file": {
        "help": "JSON file with the prompt config, in place of a stored one"
    },
    "allow_partial": {
        "action": "store_true",
        "help": "succeed although batches are unanswered",
    },
    "chat_log": {
        "help": "folder with prompt_batches and batch_replies; default: the source"
    },
    "replies_table": {"help": "Parquet table to read in place of the source's replies"},
    "backfill": {
        "help": "output folder of priority_backfill, to read the daily lists from"
    },
    "batch_size": {"type": int, "help": "CSV records per prompt"},
    "first_day": {"type": date.fromisoformat, "help": "first day to compute"},
    "last_day": {"type": date.fromisoformat, "help": "last day to compute"},
    "loaded_since": {
        "type": date.fromisoformat,
        "help": "merge only rows loaded from this day",
    },
    "skip_stored": {
        "action": "store_true",
        "help": "leave days alone that are stored already",
    },
    "min_share": {"type": float, "help": "smallest share of the rows worth reporting"},
    "tolerance": {
        "type": float,
        "help": "share by which a backlog may exceed the mean",
    },
    "member_share": {
        "type": float,
        "help": "share below which an accountant only helps out",
    },
    "origin_spacing": {
        "type": int,
        "help": "days between the training examples of a company",
    },
    "days": {"type": int, "help": "days to look ahead"},
    "segments": {"type": int, "help": "number of segments"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        run_job(spark, options)
    finally:
        spark.stop()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="duetide",
        description="Run one portfolio job on Spark. JOB --help shows its options.",
        epilog=_format_job_overview(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        _add_options(subparsers.add_parser(name, description=inspect.getdoc(job)), job)
    return parser


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the job and save its result, or print a preview if ``--save`` is not set."""
    job = JOBS[options.job]
    builders = {"settings": _settings, "pace": _pace, "model": _model}
    _, *parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: builders[name](options) if name in builders else getattr(options, name)
        for name in parameters
    }
    result_df = job(spark, **job_kwargs)
    if options.save:
        writer = result_df.write.format(options.format).options(
            **_WRITER_OPTIONS_BY_FORMAT[options.format]
        )
        output = Output(spark, options.save)
        with output.update() as update:
            writer.save(update.path(options.job))
        print(output.path(options.job))
    else:
        result_df.show(options.preview, truncate=100)


def _format_job_overview() -> str:
    lines = []
    for area, jobs in AREAS.items():
        summaries = [
            f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
        lines += [f"{area}:", *summaries, ""]
    return "\n".join(lines)


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    add = subparser.add_argument
    add("--source", required=True, help="folder of source tables, or catalog:DATABASE")
    add(
        "--save",
        metavar="FOLDER",
        help="write the returned rows there and print their path",
    )
    add(
        "--format",
        choices=_WRITER_OPTIONS_BY_FORMAT,
        default="parquet",
        help="format for --save",
    )
    add("--preview", type=int, default=50, help="rows to print without --save")
    add("--master", help="Spark master, if not set by spark-submit")
    parameters = inspect.signature(job).parameters
    if "settings" in parameters:
        add(
            "--as-of",
            type=date.fromisoformat,
            default=today(),
            help="default: today in UTC",
        )
        add("--entity", default=Settings.entity)
        add("--staff-groups", nargs="+", default=Settings.staff_groups, metavar="GROUP")
        add("--list-length", type=int, default=Settings.list_length)
        add(
            "--extension-policy",
            choices=EXTENSION_POLICIES,
            default=Settings.extension_policy,
        )
    if "pace" in parameters:
        add("--interval", help="keep running and poll this often, such as '1 minute'")
        add("--files-per-batch", type=int)
    if "model" in parameters:
        add("--chat-url", required=True, help="address of a chat-completion service")
        add("--chat-model", default=ChatModel.name)
        add(
            "--key-variable",
            default=ChatEndpoint.key_variable,
            help="holds the API key",
        )
        for name in _CHAT_LIMITS:
            add(
                f"--{name.replace('_', '-')}",
                type=int,
                default=getattr(ChatModel, name),
            )
    for name, arg_kwargs in _PASSTHROUGH_OPTIONS.items():
        if name in parameters:
            add(
                f"--{name.replace('_', '-')}",
                default=parameters[name].default,
                **arg_kwargs,
            )


def _settings(options: argparse.Namespace) -> Settings:
    return Settings(
        as_of=options.as_of,
        entity=options.entity,
        staff_groups=tuple(options.staff_groups),
        list_length=options.list_length,
        extension_policy=options.extension_policy,
    )


def _pace(options: argparse.Namespace) -> Pace:
    return Pace(options.files_per_batch, options.interval)


def _model(options: argparse.Namespace) -> ChatModel:
    endpoint = ChatEndpoint(options.chat_url, options.key_variable)
    limits = {name: getattr(options, name) for name in _CHAT_LIMITS}
    return ChatModel(endpoint, options.chat_model, **limits)
