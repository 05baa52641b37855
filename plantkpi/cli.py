"""Command-line interface: ``plantkpi <report or job> --input FOLDER [--output FOLDER] ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from plantkpi.plans.steps import publish_table
from plantkpi.registry import EntryPoint, get_job_functions, get_report_functions
from plantkpi.session import build_session
from plantkpi.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report or job, and show the first rows of its result."""
    commands = get_report_functions() | get_job_functions()
    args = _build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("plantkpi").setLevel(logging.INFO)

    entry_point = commands[args.command]
    parameters = inspect.signature(entry_point).parameters
    kwargs = {name: value for name, value in vars(args).items() if name in parameters}
    if "pace" in parameters:
        kwargs["pace"] = TriggerConfig(args.files_per_batch, args.poll_seconds)

    result = entry_point(build_session(args.master), **kwargs)
    if "output_dir" not in parameters and args.output_dir:
        result = publish_table(result, args.output_dir, args.command)
    result.show(args.rows, truncate=False)


def _build_parser(commands: dict[str, EntryPoint]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plantkpi", description="Manufacturing KPI reports and jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, entry_point in commands.items():
        description = inspect.getdoc(entry_point)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description),
            entry_point,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, entry_point: EntryPoint) -> None:
    """Add the common options, plus those that map to a parameter of ``entry_point``."""
    parameters = inspect.signature(entry_point).parameters
    now = datetime.now(UTC)
    add = parser.add_argument
    add("--input", dest="input_dir", required=True, help="the landing folder")
    add(
        "--output",
        dest="output_dir",
        required="output_dir" in parameters,
        help="the folder of stored tables",
    )
    add("--master", help="a Spark master, unless spark-submit sets one")
    add("--rows", type=int, default=20, help="how many result rows to show")
    if "run_time" in parameters:
        add(
            "--run-time",
            type=_parse_timestamp,
            default=now,
            help="the ISO time that rows are stamped with; default now",
        )
    if "today" in parameters:
        add(
            "--today",
            type=date.fromisoformat,
            default=now.date(),
            help="the reporting day; default today in UTC",
        )
    if "description" in parameters:
        add(
            "--description",
            default=parameters["description"].default,
            help="the failure description to look up",
        )
    if "merged" in parameters:
        add(
            "--merged",
            type=_parse_id_mapping,
            default=parameters["merged"].default,
            help="failure ids, as OLD=NEW,...",
        )
    if "restage" in parameters:
        add(
            "--from-staging",
            dest="restage",
            action="store_false",
            help="use the stored staging tables as they are",
        )
    if "release_before" in parameters:
        add(
            "--release-before",
            type=_parse_timestamp,
            help="let staged files older than this ISO time be archived",
        )
    if "since" in parameters:
        add(
            "--since",
            type=date.fromisoformat,
            help="the first day to compare; default all days",
        )
    if "drop_left_over" in parameters:
        add(
            "--drop-left-over",
            action="store_true",
            help="delete the KPI rows that no landed row accounts for",
        )
    if "pace" in parameters:
        add(
            "--files-per-batch",
            type=int,
            default=TriggerConfig.files_per_batch,
            help="the most files in one batch",
        )
        add(
            "--poll-seconds",
            type=int,
            help="keep running, and look for new files this often",
        )


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_id_mapping(text: str) -> dict[int, int]:
    return {
        int(old): int(new) for old, new in (pair.split("=") for pair in text.split(","))
    }
