"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from bidloom import plans
from bidloom.jobs import (
    audiences,
    campaigns,
    dictionaries,
    incremental,
    ingest,
    models,
    nightly,
    privacy,
    profiles,
    reports,
)
from bidloom.session import build_session
from bidloom.sinks.files import write_parquet
from bidloom.storage.scratch import scratch_scope
from bidloom.streaming import jobs as streams

# argparse settings by parameter annotation. Parameters of other types, such as the database and
# its credentials, come from the Spark session configuration.
_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "Fraction": {"type": Fraction},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Mapping[str, int]": {"type": json.loads, "metavar": "JSON"},
}


def get_public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the modules, keyed by name and excluding imports."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a directory of the standard tables."""
    queries = get_public_functions(*plans.get_query_modules())
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="bidloom", description="Jobs over mobile ad logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    jobs = get_public_functions(
        ingest,
        dictionaries,
        reports,
        profiles,
        audiences,
        campaigns,
        models,
        incremental,
        privacy,
        nightly,
        streams,
    )
    for name, job in {**jobs, "query": query}.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="also write the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="0 shows none"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and clean up its scratch tables."""
    options = vars(build_parser().parse_args(argv))
    job, save_path, show_rows = (options.pop(name) for name in ("job", "save", "show"))
    spark = build_session(f"bidloom {job.__name__}")
    with scratch_scope(spark):
        result_df = job(spark, **options)
        if save_path:
            result_df = write_parquet(result_df, save_path)
        if show_rows:
            result_df.show(show_rows)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option_kwargs = _OPTION_TYPES.get(parameter.annotation.removesuffix(" | None"))
    if option_kwargs is not None:
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            **option_kwargs,
        )
