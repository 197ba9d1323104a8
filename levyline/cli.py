"""Command-line interface: `python -m levyline <command> <data_dir> [options]`.

Every report, batch job and stream is exposed as a command, with its keyword arguments as options.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame

from levyline import queries
from levyline.plans import (
    backfill,
    close,
    drilldown,
    exports,
    loads,
    merges,
    packages,
    standard_audit,
    store,
)
from levyline.session import build_session
from levyline.sources.csv_files import write_csv
from levyline.sources.tables import resolve_output_folder, save_table
from levyline.streaming import billing, certificates, invoices
from levyline.streaming.runtime import AVAILABLE_NOW, Pace

Command = Callable[..., DataFrame]

BATCH_JOBS = (
    store,
    loads,
    standard_audit,
    exports,
    merges,
    close,
    backfill,
    drilldown,
    packages,
)
STREAMS = (billing, invoices, certificates)

WRITERS = {"parquet": save_table, "csv": write_csv}

OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
}


def discover_commands() -> dict[str, Command]:
    """Return the public functions whose first parameters are `spark` and `data_dir`, by name."""
    return {
        name: function
        for module in (*BATCH_JOBS, *STREAMS, queries)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    command = discover_commands()[args.command]
    parameters = inspect.signature(command).parameters
    kwargs = {name: value for name, value in vars(args).items() if name in parameters}
    if "pace" in parameters:
        kwargs["pace"] = Pace(args.files_per_batch, args.interval, args.ids_per_block)

    spark = build_session(args.master, dict(args.conf))
    result = command(spark, **kwargs)
    if args.output_dir and "output_dir" not in parameters:
        output_dir = resolve_output_folder(
            spark, args.data_dir, args.output_dir, "reports"
        )
        WRITERS[args.format](result, output_dir, args.command)
    else:
        result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("data_dir", help="folder holding the input tables")
    common_parser.add_argument(
        "--master", help="Spark master, if not given to spark-submit"
    )
    common_parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    common_parser.add_argument(
        "--show", type=int, default=50, metavar="N", help="result rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="levyline", description="Audit US sales tax on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in discover_commands().items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    type_hints = get_type_hints(command)
    parser.add_argument(
        "--output-dir", required="output_dir" in type_hints, help="folder to save to"
    )
    if "output_dir" not in type_hints:
        parser.add_argument(
            "--format", choices=WRITERS, default="parquet", help="how to save"
        )
    for name, parameter in inspect.signature(command).parameters.items():
        if name == "pace":
            parser.add_argument(
                "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
            )
            parser.add_argument(
                "--interval", help="keep polling this often, such as '1 minute'"
            )
            parser.add_argument(
                "--ids-per-block", type=int, help="ids to a partition of a table"
            )
        elif name not in ("spark", "data_dir", "output_dir"):
            required = parameter.default is inspect.Parameter.empty
            parser.add_argument(
                "--" + name.replace("_", "-"),
                required=required,
                default=parameter.default,
                help=None if required else "default: %(default)s",
                **OPTION_TYPES[type_hints[name]],
            )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
