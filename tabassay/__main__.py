"""Analyse tables from the command line: python -m tabassay INPUT... --output FOLDER [--target COLUMN]."""

import argparse
import logging
import sys
from collections.abc import Sequence

from tabassay.operators.merge import MERGE_TYPES
from tabassay.operators.outliers import OUTLIER_METHODS
from tabassay.operators.scaling import SCALING_METHODS
from tabassay.plans.auto_run import PHASES, RunOptions, analyze_files
from tabassay.plans.cleaning import MISSING_STRATEGIES, OUTLIER_ACTIONS, CleaningOptions
from tabassay.plans.working_table import TableChoice
from tabassay.session import build_session
from tabassay.sources.outputs import OutputFolder


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    defaults = CleaningOptions()
    parser = argparse.ArgumentParser(
        prog="tabassay",
        description="Profile, clean, explore and model tables on Spark.",
    )
    parser.add_argument(
        "inputs", nargs="+", help="paths ending in .csv, .parquet, .orc or .json"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for all results; a rerun adds newer versions",
    )
    parser.add_argument(
        "--target",
        help="the column to predict; without one, only phases that need none are run",
    )
    parser.add_argument("--id-column", help="a unique integer key of the first input")
    parser.add_argument(
        "--series-column", help="the column that tells time series apart"
    )
    parser.add_argument(
        "--phases",
        nargs="+",
        choices=PHASES,
        default=PHASES,
        metavar="PHASE",
        help=", ".join(PHASES),
    )
    parser.add_argument(
        "--tables",
        nargs="+",
        default=(),
        metavar="NAME",
        help="the inputs to work on, by file name without its ending; by default all related ones are merged",
    )
    parser.add_argument(
        "--keys",
        nargs="+",
        default=(),
        help="the columns to merge on; by default all shared ones",
    )
    parser.add_argument("--merge", choices=MERGE_TYPES, default="inner")
    parser.add_argument(
        "--missing", choices=MISSING_STRATEGIES, default=defaults.missing_strategy
    )
    parser.add_argument(
        "--outlier-method", choices=OUTLIER_METHODS, default=defaults.outlier_method
    )
    parser.add_argument(
        "--outlier-action", choices=OUTLIER_ACTIONS, default=defaults.outlier_action
    )
    parser.add_argument("--scaling", choices=SCALING_METHODS, default=defaults.scaling)
    parser.add_argument(
        "--thorough",
        action="store_true",
        help="also try kernel machines and other costly models",
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the analysis and print the status of each phase. Return exit code 1 if any phase failed."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tabassay").setLevel(logging.INFO)
    cleaning_options = CleaningOptions(
        args.missing,
        outlier_method=args.outlier_method,
        outlier_action=args.outlier_action,
        scaling=args.scaling,
    )
    spark = build_session()
    table_choice = TableChoice(args.tables, args.keys, args.merge)
    options = RunOptions(
        args.target,
        args.id_column,
        args.phases,
        table_choice,
        cleaning_options,
        args.thorough,
        args.series_column,
    )
    result = analyze_files(
        spark, args.inputs, OutputFolder(spark, args.output), options
    )
    for task_type, columns in result.facts.target_candidates.items():
        print(f"Possible {task_type} targets: {', '.join(columns) or 'none'}")
    result.phases.show(truncate=80)
    if result.ranking is not None:
        result.ranking.select("rank", "phase", "model", "score").orderBy("rank").show(
            10
        )
    return 0 if result.phases.where("status = 'failed'").isEmpty() else 1


if __name__ == "__main__":
    sys.exit(main())
