"""CLI entry point. Run ``python -m loantide COMMAND --help``, or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from loantide.commands import COMMANDS, UsageError
from loantide.jobs import JobFailed
from loantide.session import build_session
from loantide.warehouse import Warehouse

_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the job fails, for example on a data quality check."""
    parser = argparse.ArgumentParser(
        prog="loantide", description="Change-data-capture analytics for micro-loans."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_command_options(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    warehouse_root = options.pop("warehouse", None)
    output_path = options.pop("output", None)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loantide").setLevel(logging.INFO)
    spark = build_session()
    try:
        result = command(
            Warehouse(spark, warehouse_root) if warehouse_root else spark, **options
        )
    except UsageError as error:
        parser.error(str(error))
    except JobFailed as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(truncate=False)
    return 0


def _add_command_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    hints = typing.get_type_hints(command)
    parser.set_defaults(command=command)
    if "warehouse" in hints:
        parser.add_argument(
            "--warehouse", required=True, help="the warehouse folder, on shared storage"
        )
    for name, parameter in inspect.signature(command).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        option = "--" + name.replace("_", "-")
        option_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        if option_type is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(option, type=_PARSERS[option_type], required=True)
        else:
            parser.add_argument(
                option, type=_PARSERS[option_type], default=parameter.default
            )
    if hints["return"] is DataFrame:
        parser.add_argument(
            "--output",
            help="write all rows to this new folder instead of showing the first",
        )


if __name__ == "__main__":
    sys.exit(main())
