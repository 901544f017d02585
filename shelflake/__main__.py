"""Run one job: `python -m shelflake <job> --source <folder> [--output <folder>]`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from shelflake.jobs import Job, discover_jobs
from shelflake.lake import Lake
from shelflake.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="shelflake", description="Run a catalogue or review job on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        _add_options(command, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given on the command line and print the first rows of its result."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    rows_to_show = arguments.pop("show")
    save = arguments.pop("save")
    if save and not arguments["output_dir"]:
        parser.error("--save needs --output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelflake").setLevel(logging.INFO)

    spark = build_session()
    result = job(spark, **arguments)
    if save:
        lake = Lake(spark, arguments["source_dir"], arguments["output_dir"])
        result = lake.publish(f"reports/{job.__name__}", result)
    if rows_to_show:
        result.show(rows_to_show, truncate=60)


def _add_options(command: argparse.ArgumentParser, job: Job) -> None:
    """Add the common options, plus one for each of the job's keyword-only parameters."""
    parameters = inspect.signature(job).parameters
    command.add_argument(
        "--source", dest="source_dir", required=True, help="folder of the raw tables"
    )
    command.add_argument(
        "--output",
        dest="output_dir",
        required=parameters["output_dir"].default is inspect.Parameter.empty,
        help="folder of the written tables; without it, nothing outlasts the run",
    )
    command.add_argument(
        "--show",
        type=int,
        default=20,
        help="number of result rows to print (default: 20)",
    )
    command.add_argument(
        "--save",
        action="store_true",
        help="also store the result under reports/ in the output",
    )
    for parameter in parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        is_flag = parameter.annotation is bool
        settings = (
            {"action": argparse.BooleanOptionalAction}
            if is_flag
            else {"type": parameter.annotation}
        )
        if parameter.default is parameter.empty:
            settings.update(required=True)
        else:
            settings.update(
                default=parameter.default, help=f"default: {parameter.default}"
            )
        command.add_argument(f"--{parameter.name.replace('_', '-')}", **settings)


if __name__ == "__main__":
    main()
