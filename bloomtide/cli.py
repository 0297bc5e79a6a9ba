"""Command-line interface with one subcommand per job and options generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from bloomtide.jobs import JOBS, Job
from bloomtide.session import build_session, scoped_settings
from bloomtide.sources.tables import TABLE_SETTING
from bloomtide.sources.warehouse import Warehouse
from bloomtide.streaming.runner import CATCH_UP, TriggerConfig

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _accepts_out_dir(job: Job) -> bool:
    return "out_dir" in inspect.signature(job).parameters


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: Any
) -> None:
    if type_hint is TriggerConfig:
        subparser.add_argument(
            "--files-per-batch", type=int, default=CATCH_UP.files_per_batch
        )
        subparser.add_argument(
            "--interval", help="keep running and look for new files this often"
        )
        return
    if NoneType in get_args(type_hint):
        type_hint = get_args(type_hint)[0]
    is_sequence = get_origin(type_hint) is Sequence
    value_parser = _PARSERS.get(get_args(type_hint)[0] if is_sequence else type_hint)
    if value_parser:
        required = parameter.default is parameter.empty
        show_default = not (required or is_sequence or parameter.default is None)
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=value_parser,
            nargs="+" if is_sequence else None,
            required=required,
            default=argparse.SUPPRESS,
            help=f"default: {parameter.default}" if show_default else None,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bloomtide", description="Run one job and show its first rows."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder that holds the input"
        )
        subparser.add_argument(
            "--out-dir", help="the warehouse folder; a fresh scratch folder if left out"
        )
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            nargs=2,
            metavar=("RAW", "STORED"),
            help="read another stored table in place of a raw one, as in: --table auction_results auction_clean",
        )
        default_name = None if _accepts_out_dir(job) else name
        subparser.add_argument(
            "--save-as",
            default=default_name,
            help="publish the job's result under this name",
        )
        type_hints = get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. If it writes no output itself, publish its result under the job's name by default."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("data_dir")
    out_dir = options.pop("out_dir")
    save_as = options.pop("save_as")
    table_overrides = {
        TABLE_SETTING + raw: stored for raw, stored in options.pop("table")
    }
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bloomtide").setLevel(logging.INFO)

    spark, job = build_session(), JOBS[job_name]
    warehouse = Warehouse(spark, out_dir)
    if _accepts_out_dir(job):
        options["out_dir"] = warehouse.root
    with scoped_settings(spark, table_overrides):
        result_df = job(spark, data_dir, **options)
    if save_as:
        result_df = warehouse.publish(save_as, result_df)
    result_df.show()
