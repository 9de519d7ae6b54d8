"""Run a built-in job on a directory of raw tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs import (
    addresses,
    audits,
    deliveries,
    exports,
    layers,
    masters,
    places,
    portals,
    stewards,
)
from quayside.session import build_session

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job
    for module in (
        masters,
        audits,
        deliveries,
        portals,
        layers,
        addresses,
        places,
        stewards,
        exports,
    )
    for job in module.JOBS
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments, run the selected job, and write or show its result."""
    job_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "quayside.jobs",
        description=__doc__,
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="folder that holds each raw table as {name}.parquet"
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    args = parser.parse_args(argv)
    result_df = JOBS[args.job](build_session(args.job), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
