"""Run a corpus job on a directory of tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.llm import jobs
from tillroll.runtime import scratch
from tillroll.runtime.session import session_builder


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and clean up its files in the shared scratch directory on exit."""
    parser = ArgumentParser(prog="python -m tillroll.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs.JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "data", help="the folder with the tables that the job reads"
        )
        command.add_argument("output", help="a new folder for the report as Parquet")
    args = parser.parse_args(argv)
    spark = spark or session_builder("tillroll-corpus").getOrCreate()
    with scratch.scope(spark):
        args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
