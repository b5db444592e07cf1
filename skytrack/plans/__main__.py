"""The analysis program: ``python -m skytrack.plans <folder>`` prints every answer."""

from __future__ import annotations

import sys

from skytrack.plans.report import analysis_report
from skytrack.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Print the analysis report of a dataset folder."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 1:
        raise SystemExit("usage: python -m skytrack.plans <dataset folder>")
    spark = build_session(app_name="skytrack-analysis")
    analysis_report(spark, args[0]).orderBy("question", "variant").show(1000, truncate=False)


if __name__ == "__main__":
    main()
