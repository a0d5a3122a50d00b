"""Command-line interface to list and run jobs, stream topics and compare order counts."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta
from typing import TypeVar

from tillstream.functions.clock import timestamp_literal
from tillstream.functions.rules import Rules
from tillstream.operators.publish import Topics
from tillstream.plans.catalog import (
    SUBJECTS,
    all_jobs,
    jobs_of,
    settings_of,
    stores_tables,
)
from tillstream.session import build_session
from tillstream.sources.brokers import KafkaBroker
from tillstream.sources.registry import SchemaRegistry, read_registry
from tillstream.sources.workspace import Workspace
from tillstream.streaming.application import (
    COUNT_TABLES,
    compare_stored_counts,
    create_file_broker,
    start_on_broker,
)
from tillstream.streaming.group import StreamGroup

Settings = TypeVar("Settings", Rules, Topics)
# Each field of these dataclasses becomes a 'follow' option: the field name plus this suffix.
_OPTION_SUFFIXES = {Rules: "", Topics: "_topic"}
_NAME_VALUE_KWARGS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "VALUE"),
}
# Parsers for job settings, keyed by the type of the setting's default value.
_TYPE_PARSERS = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda text: timedelta(seconds=float(text)),
    tuple: lambda text: tuple(map(int, text.split(","))),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is _stream_orders and bool(options.broker) != bool(
        options.registry
    ):
        parser.error("--broker and --registry go together")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillstream", description="Order-stream analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--work", help="folder under which each job keeps its tables and resumes"
    )
    run_parser.add_argument("--output", help="new folder for the result as Parquet")
    run_parser.add_argument(
        "--set",
        **_NAME_VALUE_KWARGS,
        help="a setting that 'list' shows; spans are in seconds",
    )

    follow_parser = add_command("follow", _stream_orders)
    source_group = follow_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="folder whose topic tables keep getting new files"
    )
    source_group.add_argument("--broker", help="Kafka bootstrap servers")
    follow_parser.add_argument(
        "--registry", help="address of the broker's schema registry"
    )
    follow_parser.add_argument(
        "--kafka-option",
        **_NAME_VALUE_KWARGS,
        help="an option of Spark's Kafka connector",
    )
    follow_parser.add_argument(
        "--partitions", type=int, default=1, help="per order topic on the broker"
    )
    follow_parser.add_argument(
        "--work", required=True, help="folder of the tables and the progress"
    )
    follow_parser.add_argument(
        "--every", type=float, help="seconds between batches; else catch up once"
    )
    for settings_cls, suffix in _OPTION_SUFFIXES.items():
        for field in fields(settings_cls):
            flag = f"--{field.name}{suffix}".replace("_", "-")
            default = field.default
            follow_parser.add_argument(
                flag, type=type(default), default=default, help=f"else {default}"
            )

    compare_parser = add_command("compare", _compare_order_counts)
    compare_parser.add_argument("feed", choices=COUNT_TABLES)
    compare_parser.add_argument(
        "--work", required=True, help="the folder given to 'follow'"
    )
    compare_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="a time in UTC; else now"
    )
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    """Show every job and what it does."""
    for subject in SUBJECTS:
        print(subject)
        for name, job in jobs_of(subject).items():
            print(f"  {name}: {inspect.getdoc(job).splitlines()[0]}")
            for setting, default in settings_of(job).items():
                print(f"      {setting} = {default}")


def _run_job(options: argparse.Namespace) -> None:
    """Run one job, and show or save its result."""
    job = all_jobs()[options.job]
    defaults = settings_of(job)
    if unknown_settings := dict(options.set).keys() - defaults.keys():
        raise SystemExit(
            f"{options.job} has no setting {', '.join(sorted(unknown_settings))}"
        )
    job_kwargs = {
        name: _TYPE_PARSERS[type(defaults[name])](text) for name, text in options.set
    }
    if options.work and stores_tables(job):
        job_kwargs["work_dir"] = f"{options.work}/{options.job}"
    result_df = job(build_session(), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _stream_orders(options: argparse.Namespace) -> None:
    """Stream both order topics into all routes, window tables and listener outputs."""
    workspace = Workspace(build_session(), options.work)
    rules = _build_settings(options, Rules)
    topics = _build_settings(options, Topics)
    if options.broker:
        client_options = dict(options.kafka_option)
        broker = KafkaBroker(
            options.broker, client_options, partitions=options.partitions
        )
        registry = SchemaRegistry.from_service(options.registry)
    else:
        broker = create_file_broker(workspace, options.data, topics)
        registry = read_registry(workspace.spark, options.data)
    trigger_interval = (
        None if options.every is None else timedelta(seconds=options.every)
    )
    with StreamGroup(workspace, trigger_interval) as streams:
        if trigger_interval is not None:
            for stop_signal in (signal.SIGINT, signal.SIGTERM):
                signal.signal(stop_signal, lambda *_: streams.request_stop())
        start_on_broker(streams, broker, registry, rules, topics=topics)


def _compare_order_counts(options: argparse.Namespace) -> None:
    """Print a feed's order count of the last five minutes against the five before, as JSON."""
    counts_table = Workspace(build_session(), options.work).table(
        COUNT_TABLES[options.feed]
    )
    as_of = None if options.as_of is None else timestamp_literal(options.as_of)
    print(compare_stored_counts(counts_table, as_of).toJSON().first())


def _build_settings(options: argparse.Namespace, kind: type[Settings]) -> Settings:
    suffix = _OPTION_SUFFIXES[kind]
    return kind(
        **{field.name: getattr(options, field.name + suffix) for field in fields(kind)}
    )
