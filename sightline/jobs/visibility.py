"""Export CRM record visibility for active users and keep a stored visibility table up to date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sightline.errors import require_arguments
from sightline.functions.columns import column
from sightline.functions.times import timestamp_literal
from sightline.operators.reach import (
    PrincipalUserLists,
    ResolvedSharingModel,
    resolve_model,
)
from sightline.operators.sharing_changes import (
    apply_model_changes,
    apply_share_deletions,
)
from sightline.operators.visibility import (
    gained_visibility,
    lost_visibility,
    explode_user_record_pairs,
    record_visibility,
)
from sightline.runtime import run_concurrently
from sightline.sources.crm import ModelFiles, read_sharing_model, read_sharing_model_csv
from sightline.sources.csv_files import write_csv
from sightline.sources.uploads import read_upload
from sightline.sources.visibility_table import VisibilityTable
from sightline.sources.warehouse import read_table
from sightline.storage.files import write_table
from sightline.storage.scratch import materialize, release


@dataclass(frozen=True)
class ObjectType:
    """Input and output configuration for one object type.

    Attributes:
        name: The object type's name in the view-all permissions.
        shares: The path to the shares CSV.
        records: The path to the records CSV.
        output: The output directory for ``user_id, object_id`` pairs.
        share_id_column: The column of ``shares`` that holds the id of the shared record.
        principal_column: The column of ``shares`` that holds the user or group id.
        record_id_column: The id column of ``records``.
    """

    name: str
    shares: str
    records: str
    output: str
    share_id_column: str = "ObjectId"
    principal_column: str = "UserOrGroupId"
    record_id_column: str = "Id"


def export_visibility(
    spark: SparkSession,
    *,
    model: ModelFiles | str,
    object_types: Sequence[ObjectType],
    encoding: str = "UTF-8",
    compression: str = "gzip",
) -> None:
    """Write one compressed CSV table of ``user_id, object_id`` per object type, overwriting existing output.

    The sharing model is resolved once, and then all object types are processed concurrently.

    Args:
        spark: The Spark session.
        model: The CRM's CSV exports of the sharing model, or a warehouse directory containing the model.
        object_types: The object types to process.
        encoding: The encoding of all input files.
        compression: Any Spark compression codec for text files, or ``none``.
    """
    require_arguments(model=model)
    if len({object_type.output for object_type in object_types}) < len(object_types):
        raise ValueError("each object type needs an output of its own")

    def load_resolved_model() -> ResolvedSharingModel:
        if isinstance(model, str):
            return resolve_model(read_sharing_model(spark, model))
        return resolve_model(read_sharing_model_csv(spark, model, encoding))

    def read_inputs(object_type: ObjectType) -> tuple[DataFrame, DataFrame]:
        read = partial(read_upload, spark, encoding=encoding)
        type_column = lit(object_type.name).alias("object_type")
        shares = read(object_type.shares).select(
            type_column,
            column(object_type.share_id_column).alias("record_id"),
            column(object_type.principal_column).alias("principal_id"),
        )
        return shares, read(object_type.records).select(
            type_column, column(object_type.record_id_column).alias("record_id")
        )

    resolved_model, *inputs = run_concurrently(
        spark,
        load_resolved_model,
        *(partial(read_inputs, object_type) for object_type in object_types),
    )

    def export(object_type: ObjectType, shares: DataFrame, records: DataFrame) -> None:
        pairs = record_visibility(resolved_model, shares, records).selectExpr(
            "user_id", "record_id AS object_id"
        )
        write_csv(pairs, object_type.output, compression=compression)

    run_concurrently(
        spark,
        *(
            partial(export, object_type, *tables)
            for object_type, tables in zip(object_types, inputs, strict=True)
        ),
    )


def refresh_visibility(
    spark: SparkSession, *, warehouse: str, table: str, since: datetime
) -> DataFrame:
    """Merge access granted by shares created at or after ``since`` into the visibility table at ``table``.

    If the table does not exist, it is first initialized from the older shares and the view-all permissions.
    Returns the new user-record pairs with ``gained_at``, the timestamp of the earliest share granting each pair.
    The merge is idempotent, even after an interrupted run. Use ``revoke_visibility`` to remove revoked access.
    """
    require_arguments(table=table)
    resolved_model = resolve_model(read_sharing_model(spark, warehouse))
    shares = read_table(spark, warehouse, "record_shares")
    is_new = col("created_at") >= timestamp_literal(since)
    target = VisibilityTable(spark, table)
    if not target.exists():
        records = read_table(spark, warehouse, "record_versions")
        target.add(
            record_visibility(
                resolved_model, shares.filter(~is_new), records, listed=True
            )
        )
    return target.add(
        gained_visibility(
            resolved_model,
            shares.filter(is_new),
            target.read_lists(near=shares.filter(is_new)),
        )
    )


def revoke_visibility(
    spark: SparkSession, *, warehouse: str, table: str, reports: str
) -> DataFrame:
    """Apply the ``sharing_changes`` log to the visibility table at ``table`` and return the revoked user-record pairs.

    If the table does not exist, it is first initialized to its state before the changes. Revoked pairs are written
    to ``lost`` under ``reports``, and the table is then replaced atomically. Access still granted through any path
    is retained, and reverted changes have no effect. The job is idempotent, even after an interrupted run.
    """
    require_arguments(table=table, reports=reports)
    model = read_sharing_model(spark, warehouse)
    table_names = ("record_shares", "record_versions", "sharing_changes")
    shares, records, changes = (
        read_table(spark, warehouse, name) for name in table_names
    )
    target = VisibilityTable(spark, table)

    def load_current_visibility() -> DataFrame:
        if not target.exists():
            target.add(
                record_visibility(resolve_model(model), shares, records, listed=True)
            )
        return target.read_lists()

    def resolve_updated_model() -> tuple[ResolvedSharingModel, PrincipalUserLists]:
        resolved_model = resolve_model(apply_model_changes(model, changes))
        return resolved_model, resolved_model.listing

    current_lists, (resolved_model, _) = run_concurrently(
        spark, load_current_visibility, resolve_updated_model
    )
    updated_lists = materialize(
        lost_visibility(
            resolved_model,
            current_lists,
            apply_share_deletions(shares, changes),
            records,
        )
    )
    revoked_pairs = write_table(
        explode_user_record_pairs(updated_lists, "lost_ids"), f"{reports}/lost"
    )
    target.replace(updated_lists.drop("lost_ids").filter("size(user_ids) > 0"))
    release(updated_lists)
    return revoked_pairs
