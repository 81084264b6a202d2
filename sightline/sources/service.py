"""State tables of the multi-tenant analytics service, which the sync jobs read and replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sightline.sources.warehouse import read_table
from sightline.storage.snapshots import SnapshotStore

_USER_COLUMNS = (
    "login",
    "user_uri",
    "first_name",
    "last_name",
    "email",
    "sso_provider",
)

# Until its first commit, each table is read from the service's warehouse export: (source table, filter, columns).
_EXPORTED_TABLES = {
    "directory": ("service_users", "realm = 'directory'", _USER_COLUMNS),
    "members": (
        "service_users",
        "realm != 'directory'",
        ("realm AS tenant_id", *_USER_COLUMNS, "role_name"),
    ),
    # When login is null, filter_uris applies to every member with the same user_uri.
    "filter_holders": (
        "service_users",
        "realm != 'directory'",
        ("realm AS tenant_id", "user_uri", "filter_uris", "login"),
    ),
    "user_filters": (
        "service_objects",
        "object_type = 'user_filter'",
        ("tenant_id", "uri AS filter_uri", "body AS expression"),
    ),
    "variable_filters": (
        "service_objects",
        "object_type = 'variable_filter'",
        (
            "tenant_id",
            "variable_id",
            "uri AS filter_uri",
            "related_uri AS user_uri",
            "body AS expression",
        ),
    ),
    "catalog": (
        "service_objects",
        "object_type NOT IN ('user_filter', 'variable_filter', 'setting')",
        ("uri", "tenant_id", "object_type", "title", "summary", "tags", "tabs"),
    ),
    "settings": (
        "service_objects",
        "contains(uri, '/metadata/')",
        ("uri", "body AS value"),
    ),
}


class ServiceState:
    """The service export in ``warehouse``, overlaid with snapshots committed to the ``state`` directory.

    Without ``state``, this is a read-only view of the export.
    """

    def __init__(
        self, spark: SparkSession, warehouse: str, state: str | None = None
    ) -> None:
        self._spark = spark
        self._warehouse = warehouse
        self._snapshots = SnapshotStore(spark, state) if state else None

    def table(self, name: str, tenant: str | None = None) -> DataFrame:
        """Return the current version of a table, optionally filtered to one ``tenant``."""
        source_table, condition, columns = _EXPORTED_TABLES[name]
        df = (
            read_table(self._spark, self._warehouse, source_table)
            .filter(condition)
            .selectExpr(*columns)
        )
        paths = self._snapshots.folders(name) if self._snapshots else {}
        read_parquet = self._spark.read.schema(df.schema).parquet
        if tenant is not None:
            latest_path = paths.get(tenant) or paths.get(None)
            return (read_parquet(latest_path) if latest_path else df).filter(
                col("tenant_id") == tenant
            )
        if full_snapshot_path := paths.pop(None, None):
            df = read_parquet(full_snapshot_path)
        return (
            df.filter(~col("tenant_id").isin(*paths)).union(
                read_parquet(*paths.values())
            )
            if paths
            else df
        )

    def commit(
        self, tenant: str | None = None, /, **tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Atomically commit new versions of ``tables`` and return the committed DataFrames.

        If ``tenant`` is given, the tables hold only that tenant's rows, and other tenants' data is unaffected.
        """
        if self._snapshots is None:
            raise ValueError("a state folder is needed to change the service's tables")
        if tenant is not None:
            tables = {
                name: df.withColumn("tenant_id", lit(tenant))
                for name, df in tables.items()
            }
        return self._snapshots.commit(tenant, **tables)
