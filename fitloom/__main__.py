"""Run any job from the command line: ``python -m fitloom JOB --data-dir TABLES --output-dir RESULTS``.

Every parameter of the job's function is an option. One that takes a DataFrame takes the path of a Parquet table.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fitloom.models import cnn, kernel_svm, linear_svm, logistic, regression, selection
from fitloom.operators import (
    cleaning,
    evaluation,
    features,
    images,
    multiclass,
    profiling,
    splits,
    time_windows,
    wide_correlation,
)
from fitloom.plans import (
    classifier_studies,
    fairness_study,
    picture_networks,
    regression_studies,
)
from fitloom.sources import array_files, csv_files, formats
from fitloom.streaming import flares, monitors

JOB_MODULES = [
    *(regression_studies, classifier_studies, fairness_study, picture_networks),
    *(csv_files, array_files, formats),
    *(
        cleaning,
        profiling,
        wide_correlation,
        features,
        images,
        splits,
        time_windows,
        evaluation,
        multiclass,
    ),
    *(regression, linear_svm, logistic, kernel_svm, selection, cnn),
    *(monitors, flares),
]
TABLE_TYPES = (DataFrame, DataFrame | None)


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs keyed by name. A job is any function with an ``output_dir`` parameter."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and "output_dir" in inspect.signature(function).parameters
    }


def build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving the options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="fitloom", description="Supervised learning on large tables with PySpark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        summary = inspect.getdoc(job).partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            annotation = parameter.annotation
            required = parameter.default is parameter.empty
            if annotation is bool:
                arg_kwargs = {"action": argparse.BooleanOptionalAction}
            elif typing.get_origin(annotation) is Sequence:
                arg_kwargs = {"type": typing.get_args(annotation)[0], "nargs": "*"}
            else:
                arg_kwargs = {"type": annotation if annotation in (int, float) else str}
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=None if required else parameter.default,
                help=(
                    "a Parquet table"
                    if annotation in TABLE_TYPES
                    else None if required else "default: %(default)s"
                ),
                **arg_kwargs,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job named on the command line. If no output directory is given, show the first rows of its result."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    jobs = find_jobs(modules)
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")

    spark = (
        SparkSession.builder.appName(f"fitloom {name}")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording a Python call site for every Column makes wide expressions several times slower to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    for parameter in inspect.signature(jobs[name]).parameters.values():
        if parameter.annotation in TABLE_TYPES and options[parameter.name]:
            options[parameter.name] = spark.read.parquet(options[parameter.name])

    result = jobs[name](spark, **options)
    if not options["output_dir"]:
        result.show()


if __name__ == "__main__":
    main()
