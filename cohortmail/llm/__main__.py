"""Command-line entry point. Run `python -m cohortmail.llm --help` for usage."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohortmail.llm import queries
from cohortmail.session import start_session

REPORTS = (
    queries.quality_verdicts,
    queries.nearest_neighbours,
    queries.byte_pair_round_trip,
    queries.language_model_scores,
    queries.repeated_bytes,
    queries.packed_pieces,
    queries.repeated_passages,
    queries.near_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    reports_by_name = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="cohortmail.llm")
    parser.add_argument(
        "name", choices=reports_by_name, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or start_session(args.master)
    result = reports_by_name[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
