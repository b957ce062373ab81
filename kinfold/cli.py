"""Command-line interface to list or run built-in jobs, or resolve entities in a file or folder."""

import argparse
import inspect
import json
import re
from collections.abc import Sequence
from datetime import UTC, datetime

from kinfold.jobs.catalog import discover_jobs
from kinfold.plans.automatic import plan_table, resolve_table
from kinfold.plans.resolution import ALL_STAGES
from kinfold.plans.stages import get_stage_table
from kinfold.session import build_session
from kinfold.sources.files import FILE_TYPES, FileSource, write_files
from kinfold.sources.lake import Lake


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kinfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job over a folder of input tables"
    )
    job_parser.set_defaults(command=_run_job)
    job_parser.add_argument("name", choices=sorted(discover_jobs()), metavar="name")
    job_parser.add_argument("--data", required=True, help="the folder of input tables")
    job_parser.add_argument(
        "--lake", help="the root folder of the tables that the job stores"
    )
    job_parser.add_argument("--run-id", help="names the run, so that it can be resumed")
    job_parser.add_argument(
        "--now",
        type=_parse_utc_timestamp,
        help="the UTC time that the job takes as the present",
    )
    job_parser.add_argument(
        "--output", help="a new folder for the result; without one, a preview is shown"
    )

    resolve_parser = subparsers.add_parser(
        "resolve", help="resolve any table under derived settings"
    )
    resolve_parser.set_defaults(command=_run_resolution)
    resolve_parser.add_argument("path", help="a file, or a folder of files")
    resolve_parser.add_argument(
        "--type", choices=sorted(FILE_TYPES), help="by default, from the extension"
    )
    target_group = resolve_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--lake", help="the root folder of the tables to store")
    target_group.add_argument(
        "--dry-run", action="store_true", help="only show the derived settings"
    )
    resolve_parser.add_argument(
        "--run-id", help="names the run, so that it can be resumed"
    )
    resolve_parser.add_argument(
        "--stages", nargs="+", choices=ALL_STAGES, default=ALL_STAGES
    )
    resolve_parser.add_argument(
        "--overrides", type=json.loads, help='JSON, such as {"fuzzy_threshold": 0.9}'
    )
    return parser


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.name]
    job_options = {
        "lake_dir": options.lake,
        "run_id": options.run_id,
        "now": options.now,
    }
    job_kwargs = {
        name: value for name, value in job_options.items() if value is not None
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{options.name} takes no {' and no '.join(sorted(unsupported))}"
        )
    result_df = job(build_session(), options.data, **job_kwargs)
    if options.output:
        write_files(result_df, options.output)
    else:
        result_df.show()


def _run_resolution(options: argparse.Namespace) -> None:
    spark = build_session()
    source = FileSource(options.path, file_type=options.type)
    name = re.sub(
        r"\W+", "_", options.path.rstrip("/").rsplit("/", 1)[-1].split(".")[0]
    )
    if options.dry_run:
        print(
            json.dumps(
                plan_table(spark, source, name, options.overrides).settings, indent=2
            )
        )
        return
    lake = Lake(spark, options.lake, options.run_id)
    _, results = resolve_table(lake, source, name, options.overrides, options.stages)
    print(f"run {lake.run_id}")
    for stage, df in results.items():
        print(
            f"{stage:12}{df.count():>14,}  {lake.folder(get_stage_table(lake, name, stage))}"
        )
