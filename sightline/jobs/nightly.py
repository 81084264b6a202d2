"""Run a tenant's nightly extract, visibility computation and member sync as one resumable pipeline."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from sightline.errors import require_arguments
from sightline.jobs.membership import sync_users
from sightline.operators.audits import login_totals
from sightline.operators.changes import live_records
from sightline.operators.membership import protected_logins
from sightline.operators.reach import resolve_model
from sightline.operators.visibility import explode_user_record_pairs, record_visibility
from sightline.runtime import run_concurrently
from sightline.sources.crm import read_sharing_model
from sightline.sources.warehouse import read_table
from sightline.storage import files
from sightline.storage.scratch import materialize


def refresh_tenant(
    spark: SparkSession,
    *,
    warehouse: str,
    state: str,
    output: str,
    tenant: str,
    caller: str | None = None,
    whitelist: Sequence[str] | None = None,
) -> DataFrame:
    """Refresh a tenant and return the count and total amount of visible live records per member and object type.

    ``output`` is the directory for a single nightly run. Each stage writes a Parquet table there: ``live_records``,
    ``visibility`` and ``login_totals``, with ``members`` in parallel, and finally ``report``. Rerunning with the
    same directory skips completed stages. Invalid logins are quarantined under ``sync``. ``caller`` and
    ``whitelist`` determine which logins are protected from removal, as in ``sync_users``.
    """
    require_arguments(state=state, output=output, tenant=tenant)
    protected = protected_logins(caller, whitelist)
    versions = read_table(spark, warehouse, "record_versions")
    model = read_sharing_model(spark, warehouse)

    def run_stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        path = f"{output}/{name}"
        return (
            spark.read.parquet(path)
            if files.is_committed(spark, path)
            else files.write_table(compute(), path)
        )

    @cache
    def get_visibility_lists() -> DataFrame:
        shares = read_table(spark, warehouse, "record_shares")
        return materialize(
            record_visibility(resolve_model(model), shares, versions, listed=True)
        )

    def sync_members() -> DataFrame:
        plans = sync_users(
            spark,
            feed=read_table(spark, warehouse, "user_feed"),
            warehouse=warehouse,
            state=state,
            reports=f"{output}/sync",
            mode="one_tenant",
            tenant=tenant,
            whitelist=protected,
            ignore_failures=True,
        )
        return plans.members.filter("action != 'remove'").select("login", "role_name")

    def compute_login_totals() -> DataFrame:
        records, _ = run_concurrently(
            spark,
            lambda: run_stage("live_records", lambda: live_records(versions)),
            lambda: run_stage(
                "visibility", lambda: explode_user_record_pairs(get_visibility_lists())
            ),
        )
        return run_stage(
            "login_totals",
            lambda: login_totals(get_visibility_lists(), model.users, records),
        )

    totals, members = run_concurrently(
        spark, compute_login_totals, lambda: run_stage("members", sync_members)
    )
    report = totals.join(members, "login").select(
        "login", "object_type", "role_name", "records", "total_amount"
    )
    return run_stage("report", lambda: report)
