"""Command-line interface with one subcommand per named query, exposing its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from crankwatch.jobs.loading import load_csv_folder
from crankwatch.jobs.monitoring import monitor_csv_folder
from crankwatch.jobs.rescoring import roll_back_settings, roll_out_settings
from crankwatch.plans.catalog import QUERIES
from crankwatch.session import build_session
from crankwatch.sinks.exports import read_export
from crankwatch.sinks.files import create_writer
from crankwatch.sources.listing import list_folder
from crankwatch.streaming.folder_watch import process_csv_folder

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    **QUERIES,
    "load_csv_folder": load_csv_folder,
    "monitor_csv_folder": monitor_csv_folder,
    "process_csv_folder": process_csv_folder,
    "list_folder": list_folder,
    "read_export": read_export,
    "roll_out_settings": roll_out_settings,
    "roll_back_settings": roll_back_settings,
}

# These commands exist to persist data, so --output is required.
STORING_COMMANDS = {
    "write_partitioned_lake",
    "monthly_lake_average",
    "archive_latest_runs",
    "store_uploaded_files",
    "expire_old_readings",
    "backfill_late_days",
    "upsert_corrected_readings",
    "rescore_stored_history",
}

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping each command's required parameters to positional arguments and the rest to options."""
    parser = argparse.ArgumentParser(
        prog="crankwatch", description="Health monitoring for fleets of diesel engines."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            if parameter.name == "output" and name in STORING_COMMANDS:
                subparser.add_argument(
                    "--output",
                    required=True,
                    type=_folder,
                    help="the root of the store",
                )
            else:
                _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--save-as",
            choices=["parquet", "csv"],
            default="parquet",
            help="default: parquet",
        )
    return parser


def _folder(path: str) -> str:
    if not path.strip():
        raise argparse.ArgumentTypeError("a folder is required")
    return path


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name)
    elif parameter.annotation is bool:
        subparser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        arg_type = (
            datetime.fromisoformat
            if parameter.annotation is datetime
            else parameter.annotation
        )
        help_text = "default: %(default)s" if parameter.default else None
        subparser.add_argument(
            option, type=arg_type, default=parameter.default, help=help_text
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and save its result or print the first rows."""
    args = vars(build_parser().parse_args(argv))
    function = COMMANDS[args.pop("command")]
    save_path = args.pop("save")
    file_format = args.pop("save_as")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if args.get("output") == "":
        if args.get("every"):
            raise SystemExit(
                "crankwatch: a stream that keeps running needs --output, from which it can resume"
            )
        log.warning(
            "without --output, what the job writes is kept only as long as the shared folder"
        )
    try:
        result_df = function(build_session(), **args)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(f"crankwatch: {exc}") from exc
    if save_path:
        create_writer(result_df, file_format).save(save_path)
    else:
        result_df.show(truncate=False)
