"""Run one job from the command line: ``python -m shelfsync JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from shelfsync.jobs import (
    analytics,
    audits,
    commerce,
    continuous,
    incremental,
    platform,
    requests,
    state,
    sync,
)
from shelfsync.session import build_session
from shelfsync.settings import Settings

_MODULES = (
    commerce,
    platform,
    incremental,
    sync,
    requests,
    state,
    audits,
    analytics,
    continuous,
)

JOBS: dict[str, Callable] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def _settings_file(path: str) -> Settings:
    return Settings.from_json(Path(path).read_text())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m shelfsync")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        job_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        job_parser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        job_params = inspect.signature(job).parameters
        if "settings" in job_params:
            job_parser.add_argument(
                "--settings",
                type=_settings_file,
                required=True,
                help="a JSON file of settings",
            )
        if "store_dir" in job_params:
            job_parser.add_argument(
                "--store", dest="store_dir", help="holds state and outputs"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    rows_to_show = args.pop("show")
    output = args.pop("output")
    spark = build_session()
    result = job(spark, **args)
    if output:
        result.write.parquet(output)
        result = spark.read.parquet(output)
    result.show(rows_to_show, truncate=60)


if __name__ == "__main__":
    main()
