"""Command-line interface: ``python -m tallyforge JOB ...``. Arguments are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tallyforge import streaming
from tallyforge.plans import (
    activity,
    insider,
    listings,
    loans,
    marketplace,
    network,
    rentals,
    revenue,
    sales,
    text,
    vectors,
    weather,
)
from tallyforge.session import build_session

PACKAGES = (
    marketplace,
    rentals,
    revenue,
    sales,
    activity,
    listings,
    weather,
    network,
    insider,
    loans,
    vectors,
    text,
    streaming,
)
JOBS = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}

type Job = Callable[..., DataFrame]

# Type annotations supported by the CLI. Parameters of other types are not exposed and keep their defaults.
ARGUMENT_TYPES = {str: str, str | None: str, int: int, float: float}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyforge", description="Run one analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for param in inspect.signature(job).parameters.values():
            if (arg_type := ARGUMENT_TYPES.get(param.annotation)) is None:
                continue
            if param.default is param.empty:
                subparser.add_argument(param.name, type=arg_type)
            else:
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    type=arg_type,
                    default=param.default,
                    help="default: %(default)s",
                )
        subparser.add_argument(
            "--result",
            help="write the result as Parquet to this new folder instead of showing its start",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("job")]
    result_path = args.pop("result")
    master = args.pop("master")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyforge").setLevel(logging.INFO)
    result_df = job(build_session(master), **args)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
