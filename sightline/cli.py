"""Command-line interface: ``sightline <job> <parameters.json>``.

The JSON object holds the job function's keyword arguments. Nested objects are deserialized into dataclasses,
and timestamps are ISO 8601 strings.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from types import UnionType
from typing import Any

from pyspark.errors import AnalysisException

from sightline.jobs import (
    catalog,
    datasets,
    extracts,
    filters,
    hierarchy,
    membership,
    nightly,
    visibility,
)
from sightline.jobs.provisioning import provision_tenant
from sightline.jobs.replicas import reconcile_replica
from sightline.plans.runner import run_query
from sightline.session import build_session
from sightline.streaming import changes, directory
from sightline.streaming.visibility import stream_visibility

JOBS: dict[str, Callable[..., Any]] = {
    "export-hierarchy": hierarchy.export_hierarchy,
    "export-visibility": visibility.export_visibility,
    "refresh-visibility": visibility.refresh_visibility,
    "revoke-visibility": visibility.revoke_visibility,
    "sync-user-filters": filters.sync_user_filters,
    "sync-variable-filters": filters.sync_variable_filters,
    "sync-users": membership.sync_users,
    "check-user-feed": membership.check_user_feed,
    "provision-tenant": provision_tenant,
    "extract-objects": extracts.extract_objects,
    "extract-full": extracts.extract_full,
    "extract-incremental": extracts.extract_incremental,
    "backfill-extracts": extracts.backfill_extracts,
    "reconcile-replica": reconcile_replica,
    "write-month-ends": extracts.write_month_ends,
    "log-fields": extracts.log_fields,
    "load-dataset": datasets.load_dataset,
    "export-catalog": catalog.export_catalog,
    "update-catalog": catalog.update_catalog,
    "plan-exports": catalog.plan_exports,
    "refresh-tenant": nightly.refresh_tenant,
    "run-query": run_query,
    "stream-changes": changes.ingest_changes,
    "stream-field-logs": changes.stream_field_logs,
    "stream-current-records": changes.maintain_current_records,
    "stream-visibility": stream_visibility,
    "stream-directory": directory.upsert_directory,
}


def _convert_value(name: str, value: Any, hint: Any) -> Any:
    """Convert a JSON value to the type in ``hint``. Types are strict, so the string "false" is never read as true."""
    for candidate_type in (
        typing.get_args(hint) if isinstance(hint, UnionType) else [hint]
    ):
        if typing.get_origin(candidate_type) is Sequence:
            if isinstance(value, list):
                return [
                    _convert_value(name, item, *typing.get_args(candidate_type))
                    for item in value
                ]
        elif dataclasses.is_dataclass(candidate_type) and isinstance(value, dict):
            return candidate_type(**_convert_parameters(candidate_type, value))
        elif candidate_type is datetime and isinstance(value, str):
            return datetime.fromisoformat(value)
        elif isinstance(value, candidate_type):
            return value
    raise TypeError(f"{name} cannot be {json.dumps(value)}")


def _convert_parameters(
    target: Callable[..., Any], values: dict[str, Any]
) -> dict[str, Any]:
    hints = typing.get_type_hints(target)
    if unknown_names := values.keys() - hints.keys():
        raise TypeError(f"unknown parameter {', '.join(sorted(unknown_names))}")
    return {
        name: _convert_value(name, value, hints[name]) for name, value in values.items()
    }


def parse_job_arguments(
    job: Callable[..., Any], parameters: dict[str, Any]
) -> dict[str, Any]:
    """Parse the keyword arguments for ``job``. Unknown, missing or wrongly typed parameters raise a ``TypeError``."""
    inspect.signature(job).bind(None, **parameters)
    return _convert_parameters(job, parameters)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sightline", description="Run one of Sightline's Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "`")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        keys = ", ".join(list(inspect.signature(job).parameters)[1:])
        subparser.add_argument(
            "parameters", type=Path, help=f"a JSON file with the keys {keys}"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        job_kwargs = parse_job_arguments(
            job, json.loads(args.parameters.read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"{args.parameters}: {error}")
    try:
        job(build_session(f"sightline {args.job}"), **job_kwargs)
    except (AnalysisException, FileExistsError, ValueError) as error:
        print(f"sightline {args.job}: {error}", file=sys.stderr)
        return 1
    return 0
