"""Run jobs from a scheduler or a shell. A failed command logs the error and exits with status 1."""

import argparse
import logging
from collections.abc import Sequence

from forgelake.cli import changing, following, loading, reporting
from forgelake.cli.options import Command
from forgelake.errors import LakeError
from forgelake.session import build_session

log = logging.getLogger("forgelake")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command.run(
            build_session(f"forgelake {args.command.name}", settings=dict(args.conf)),
            args,
        )
    except LakeError as exc:
        log.error("%s failed: %s", args.command.name, exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forgelake", description=__doc__)
    parser.add_argument(
        "--conf",
        help="Spark setting",
        nargs=2,
        metavar=("NAME", "VALUE"),
        action="append",
        default=[],
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (loading, changing, reporting, following):
        for command in vars(module).values():
            if isinstance(command, Command):
                subparser = subparsers.add_parser(
                    command.name, help=command.summary, description=command.summary
                )
                subparser.set_defaults(command=command)
                for flag, options in command.arguments:
                    subparser.add_argument(flag, **options)
    return parser
