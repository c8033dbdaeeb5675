"""Command line: run a job or a query on a folder of tables."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from galeray.errors import InputError
from galeray.models.families import FAMILIES, GRID_PRESETS, LINEAR_GRIDS
from galeray.operators.features import NUMERIC_FEATURES
from galeray.operators.revenue import FIXED_SHARES
from galeray.operators.scenarios import MAIN_SCENARIO
from galeray.plans import (
    dataset,
    experiments,
    handover,
    outlook,
    reports,
    revenue,
    study,
)
from galeray.plans.catalog import queries
from galeray.session import build_session
from galeray.sources.output import OutputFolder

MAX_DISPLAY_ROWS = 40
RESUME_HELP = "keep the families and scenarios that an earlier run finished"


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="galeray", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master (default: the one given to spark-submit, or all local cores)",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="key=value",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job_parser(name: str, summary: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument("data_dir", help="folder of input tables")
        command.add_argument("output_dir", help="folder for the results")
        return command

    def add_model_options(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument(
            "--grids",
            choices=GRID_PRESETS,
            default="full",
            help="how wide a search (default: full)",
        )
        command.add_argument(
            "--families", nargs="+", choices=FAMILIES, default=list(FAMILIES)
        )
        command.add_argument(
            "--no-cross-validation", dest="cross_validate", action="store_false"
        )
        return command

    command = add_job_parser(
        "dataset", "build the stage tables, the panel and the audit"
    )
    command.add_argument(
        "--skip",
        nargs="+",
        choices=dataset.STAGES,
        default=[],
        help="stages to reuse as stored",
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="stop at a repeated asset id or an unusable payload",
    )
    command.add_argument(
        "--csv", action="store_true", help="export the tables as CSV as well"
    )

    command = add_job_parser(
        "prepare", "turn the folder's model_panel_clean into modelling input"
    )
    command.add_argument(
        "--strict", action="store_true", help="stop at a percentage that cannot be read"
    )

    add_job_parser(
        "forecast",
        "forecast the test period with the boosted model that is stored in the output folder",
    )
    add_job_parser("publish", "fit a boosted model and store it")

    command = add_model_options(
        add_job_parser("experiments", "tune, fit and rank the models of every scenario")
    )
    command.add_argument("--scenarios", nargs="+", help="run only these")
    command.add_argument("--resume", action="store_true", help=RESUME_HELP)

    command = add_model_options(
        add_job_parser("subsets", "run the experiment on subsets of the fleet")
    )
    command.add_argument(
        "--subset",
        action="append",
        default=[],
        metavar="name=condition",
        help="a condition in SQL",
    )
    command.add_argument(
        "--features", choices=NUMERIC_FEATURES, default=MAIN_SCENARIO.feature_spec
    )
    command.add_argument("--resume", action="store_true", help=RESUME_HELP)
    command.set_defaults(families=list(LINEAR_GRIDS))

    command = add_job_parser(
        "outlook", "forecast output and fixed-price revenue beyond the end of the panel"
    )
    command.add_argument("--months", type=int, default=12)

    command = add_job_parser("revenue", "price stored forecasts and measure their risk")
    command.add_argument(
        "--shares",
        nargs="+",
        type=float,
        default=FIXED_SHARES,
        help="shares sold at the fixed price",
    )
    command.add_argument(
        "--test-only", action="store_true", help="leave validation forecasts out"
    )
    command.add_argument(
        "--csv", action="store_true", help="export the tables as CSV as well"
    )

    command = add_job_parser("reports", "write the tables behind the charts")
    command.add_argument("--scenario", default=MAIN_SCENARIO.name)
    command.add_argument(
        "--revenue-scenario", default=revenue.CENTRAL_CASE.revenue_scenario
    )
    command.add_argument(
        "--share", type=float, default=revenue.CENTRAL_CASE.fixed_share_assumption
    )
    command.add_argument("--model", default=revenue.CENTRAL_CASE.model)

    command = add_model_options(
        add_job_parser(
            "study", "run all four jobs, from raw inputs to revenue and charts"
        )
    )
    command.add_argument("--scenario", default=MAIN_SCENARIO.name)

    subparsers.add_parser("list", help="list the queries")
    command = subparsers.add_parser(
        "query", help="run one query and show or save its result"
    )
    command.add_argument("name", choices=queries(), metavar="name")
    command.add_argument("data_dir", help="folder of input tables")
    command.add_argument(
        "--save",
        metavar="folder",
        help="store the result in this folder, under the query's name",
    )
    command.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    return parser


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.partition("=")[::2] for pair in pairs)


def _model_options(args: argparse.Namespace) -> dict:
    grids = {name: GRID_PRESETS[args.grids][name] for name in args.families}
    return {"grids": grids, "cross_validate": args.cross_validate}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    result = queries()[args.name](spark, args.data_dir)
    if not args.save:
        return result
    output = OutputFolder(spark, args.save)
    if args.format == "csv":
        output.export_csv(args.name, result)
    else:
        output.write(args.name, result)
    return None


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a parsed command and return the DataFrame to display, if any."""
    if args.command == "query":
        return _run_query(spark, args)
    job_args = spark, args.data_dir, args.output_dir
    match args.command:
        case "dataset":
            stages = [stage for stage in dataset.STAGES if stage not in args.skip]
            return dataset.build_dataset(
                *job_args, stages=stages, strict=args.strict, csv=args.csv
            )
        case "prepare":
            return handover.prepare_stored_panel(*job_args, strict=args.strict)
        case "publish":
            return handover.publish_boosted_model(*job_args)
        case "forecast":
            return handover.forecast_with_stored_model(*job_args)
        case "experiments":
            job_kwargs = {"scenarios": args.scenarios, "resume": args.resume}
            return experiments.run_scenario_matrix(
                *job_args, **job_kwargs, **_model_options(args)
            )
        case "subsets":
            job_kwargs = {
                "subsets": _parse_key_value_pairs(args.subset),
                "feature_spec": args.features,
                "resume": args.resume,
            }
            return experiments.run_subset_experiments(
                *job_args, **job_kwargs, **_model_options(args)
            )
        case "outlook":
            return outlook.forecast_year_ahead(*job_args, months=args.months)
        case "revenue":
            job_kwargs = {
                "shares": args.shares,
                "include_validation": not args.test_only,
                "csv": args.csv,
            }
            return revenue.run_revenue_risk(*job_args, **job_kwargs)
        case "reports":
            revenue_case = revenue.RevenueCase(
                args.revenue_scenario, args.share, args.model
            )
            return reports.build_report_tables(
                *job_args, scenario=args.scenario, case=revenue_case
            )
        case _:
            return study.run_study(
                *job_args, scenario=args.scenario, **_model_options(args)
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(query).splitlines()[0]}"
                for name, query in queries().items()
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("galeray").setLevel(logging.INFO)
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    with build_session(
        args.master or (None if is_spark_submit else "local[*]"),
        _parse_key_value_pairs(args.conf),
    ) as spark:
        try:
            if (result := run_command(spark, args)) is not None:
                result.show(MAX_DISPLAY_ROWS, truncate=False)
        except InputError as error:
            print(f"galeray: {error}", file=sys.stderr)
            return 1
    return 0
