"""Run tripmill's jobs on tables of your choice.

Specify a table as the path to a Parquet file or directory. Where noted, db:NAME refers to a table in the
database configured by the TRIPMILL_DB_* environment variables. Timestamps use ISO 8601 format in UTC.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException

from tripmill import commands
from tripmill.errors import TripmillError
from tripmill.session import get_session

log = logging.getLogger(__name__)

COMMANDS: dict[str, Callable[..., str]] = {
    "rebuild": commands.rebuild_mart,
    "backfill": commands.backfill_mart,
    "refresh": commands.refresh_mart,
    "plan": commands.plan_repairs,
    "delete": commands.delete_from_mart,
    "compact": commands.compact_mart,
    "chain": commands.build_marts,
    "publish": commands.publish_to_database,
    "payments": commands.build_payments,
    "history": commands.build_history,
    "correct": commands.apply_corrections,
    "extract": commands.extract_table,
    "load": commands.load_files,
    "screen": commands.screen_trips,
    "merge": commands.merge_into_trips,
    "compile": commands.compile_manifests,
    "launches": commands.write_launches,
    "schedules": commands.write_schedules,
    "stream": commands.stream_trips,
    "follow": commands.stream_changes,
    "query": commands.save_query,
}


def _build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="tripmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    converters = {int: int, datetime | None: datetime.fromisoformat}
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name}",
                type=converters.get(parameter.annotation, str),
                required=parameter.default is parameter.empty,
                default=parameter.default,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its summary. Return 1 if the job rejects its input or fails verification."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    try:
        print(COMMANDS[name](get_session(f"tripmill {name}"), **options))
    except TripmillError as error:
        log.error("%s failed: %s", name, error)
        return 1
    except AnalysisException as error:
        log.error(
            "%s cannot use the given tables: %s", name, str(error).partition("\n")[0]
        )
        return 1
    return 0
