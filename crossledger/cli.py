"""Command-line interface: ``python -m crossledger JOB DATA_DIR [options]``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from crossledger.jobs import discover_jobs
from crossledger.session import build_session
from crossledger.storage.published import VersionYear


def version_year(text: str) -> VersionYear:
    """Parse a version and year such as ``v12:2023``."""
    version, year = text.rsplit(":", 1)
    return version, int(year)


def setting(text: str) -> tuple[str, str]:
    """Read a Spark setting written as ``spark.master=local[4]``."""
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="crossledger", description="Build and check regional income accounts."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            arg_options = _get_argument_options(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(flag, required=True, **arg_options)
            else:
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **arg_options,
                )
        subparser.add_argument(
            "--result", help="write the returned table to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if there is no --result"
        )
        subparser.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            help="a Spark setting, as KEY=VALUE",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then print or write the DataFrame it returns."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job, result_path, num_rows, spark_conf = map(
        options.pop, ("job", "result", "show", "conf")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("crossledger").setLevel(logging.INFO)
    try:
        result_df = job(build_session(dict(spark_conf)), **options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(num_rows, truncate=False)


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if get_origin(annotation) is UnionType:
        return _get_argument_options(
            next(arg for arg in get_args(annotation) if arg is not NoneType)
        )
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argument_options(get_args(annotation)[0])}
    converters = {date: date.fromisoformat, VersionYear: version_year}
    return {
        "type": converters.get(annotation) or getattr(annotation, "parse", annotation)
    }
