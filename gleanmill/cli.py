"""Run a job from the command line. Options are derived from the job function's parameters."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from gleanmill.jobs import BATCH_JOBS, IMPORT_JOBS, STREAMING_JOBS
from gleanmill.session import build_session
from gleanmill.sources import publish

ALL_JOBS = (*BATCH_JOBS, *IMPORT_JOBS, *STREAMING_JOBS)


def _add_job(subparsers, job: Callable) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    job_parser = subparsers.add_parser(
        job.__name__, help=summary, description=description
    )
    job_parser.set_defaults(job=job)
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        # Without an output directory, a job's tables would be lost when the process exits.
        is_required = (
            parameter.default is parameter.empty or parameter.name == "output_dir"
        )
        is_int = int in (parameter.annotation, *typing.get_args(parameter.annotation))
        job_parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=int if is_int else str,
            required=is_required,
            default=None if is_required else parameter.default,
            help=None if is_required else "default: %(default)s",
        )
    job_parser.add_argument(
        "--save", metavar="PATH", help="publish the result instead of showing it"
    )


def build_parser(jobs: Sequence[Callable] = ALL_JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="gleanmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        _add_job(subparsers, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable] = ALL_JOBS
) -> None:
    """Run the job selected on the command line, and show or publish its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gleanmill").setLevel(logging.INFO)
    result_df = job(build_session(f"gleanmill {job.__name__}"), **options)
    if save_path:
        publish(result_df, save_path)
    else:
        result_df.show()
