"""Command-line interface. Each job is a subcommand, and its keyword parameters are exposed as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kithwork.plans import (
    audits,
    clusters,
    engagement,
    estimates,
    exports,
    extracts,
    graph,
    ingest,
    kmeans,
    models,
    social,
    upkeep,
)
from kithwork.session import start_session
from kithwork.sources.delimited import write_delimited
from kithwork.sources.inputs import Data, TextInput, locate
from kithwork.sources.schemas import TABLES
from kithwork.streaming import clusters as live_clusters
from kithwork.streaming import ingest as live_ingest
from kithwork.streaming import social as live_social

Job = Callable[..., DataFrame]

_REPORT_MODULES = (social, engagement, extracts, audits, estimates, graph, models)
_BATCH_MODULES = (*_REPORT_MODULES, ingest, upkeep, kmeans, clusters, exports)
_STREAMING_MODULES = (live_social, live_ingest, live_clusters)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public function that takes ``spark`` and ``data`` and returns a DataFrame."""
    jobs = {}
    for module in _BATCH_MODULES + _STREAMING_MODULES:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and _is_job(function)
            ):
                jobs[name] = function
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data"]
        and signature.return_annotation is DataFrame
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "kithwork", description="Social-network reports and point clustering on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_common_options(subparser)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_job_option(subparser, parameter)
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    input_group = parser.add_mutually_exclusive_group()
    input_group.add_argument(
        "--data",
        metavar="FOLDER",
        help="folder that holds TABLE.parquet, TABLE.csv or TABLE.txt",
    )
    input_group.add_argument(
        "--input",
        metavar="TABLE=PATH",
        type=_named_path,
        action="append",
        default=[],
        help="path of one input",
    )
    for flag, verb in (("--header", "starts"), ("--no-header", "does not start")):
        help_text = f"each text file of TABLE {verb} with a header (default: tell from its first line)"
        parser.add_argument(
            flag,
            metavar="TABLE",
            choices=TABLES,
            action="append",
            default=[],
            help=help_text,
        )
    parser.add_argument(
        "--save-table",
        metavar="FOLDER",
        help="write the result to a new folder as Parquet",
    )
    parser.add_argument(
        "--save-text", metavar="FOLDER", help="write the result to a new folder as text"
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        help="rows to print (default: 20 if nothing is stored)",
    )


def _named_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with TABLE one of {', '.join(TABLES)}"
        )
    return table, path


def _add_job_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    option_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is inspect.Parameter.empty:
        parser.add_argument(flag, type=option_type, required=True)
    else:
        converter = datetime.fromisoformat if option_type is datetime else option_type
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=converter, default=parameter.default, help=help_text
        )


def _resolve_csv_headers(
    spark: SparkSession, data: Data, headers: dict[str, bool]
) -> Data:
    if not headers:
        return data
    paths = {}
    for table in TABLES:
        with suppress(FileNotFoundError):
            path = locate(spark, data, table)
            paths[table] = TextInput(path, headers[table]) if table in headers else path
    return paths


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, data_dir, paths, table_path, text_path, rows_to_show = (
        options.pop(key)
        for key in ("job", "data", "input", "save_table", "save_text", "show")
    )
    headers = dict.fromkeys(options.pop("header"), True) | dict.fromkeys(
        options.pop("no_header"), False
    )
    spark = start_session(f"kithwork {job_name}")
    result = discover_jobs()[job_name](
        spark, _resolve_csv_headers(spark, data_dir or dict(paths), headers), **options
    )
    if table_path:
        result.write.parquet(table_path)
        result = result.sparkSession.read.parquet(table_path)
    if text_path:
        write_delimited(result, text_path)
    if rows_to_show is None:
        # show() may recompute the result, so a job that has written its output only prints on request.
        rows_to_show = 0 if table_path or text_path or options.get("output") else 20
    if rows_to_show:
        result.show(rows_to_show, truncate=False)
