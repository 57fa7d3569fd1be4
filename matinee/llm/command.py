"""Command-line interface for the corpus reports and the pipeline."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee.session import build_session

Report = Callable[[SparkSession, str], DataFrame]


def run_command(
    description: str, reports: Sequence[Report], argv: Sequence[str] | None = None
) -> None:
    """Run the selected report (or the only one available) and show the result or write it as Parquet."""
    reports_by_name = {report.__name__: report for report in reports}
    parser = argparse.ArgumentParser(description=description)
    parser.set_defaults(report=reports[0].__name__)
    if len(reports) > 1:
        parser.add_argument("report", choices=reports_by_name)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the rows; without one, the first rows are shown",
    )
    args = parser.parse_args(argv)
    report_df = reports_by_name[args.report](
        build_session(f"matinee {args.report}"), args.input
    )
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show()
