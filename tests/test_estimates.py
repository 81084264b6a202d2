"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from datetime import timedelta

import pytest

from sightline.operators.profiling import field_cardinality
from sightline.plans import changes, changes_sql, visibility, visibility_sql
from sightline.sources.warehouse import read_table
from tests.support import connect_duckdb, collect_rows, write_warehouse


def test_visible_records(spark, warehouse):
    exact = dict(
        connect_duckdb(warehouse).sql(visibility_sql.VISIBLE_RECORD_COUNTS).fetchall()
    )

    assert dict(
        collect_rows(visibility.approx_visible_records(spark, warehouse))
    ) == pytest.approx(exact, rel=0.05, abs=2)


def test_visible_records_counts_large_overlapping_grants_once(spark, tmp_path):
    ids_by_principal = {"ann": range(60_000), "team": range(40_000, 100_000)}
    warehouse = write_warehouse(
        tmp_path,
        crm_users=[
            {"user_id": user, "is_active": "true"} for user in ("ann", "bo", "cy")
        ],
        crm_groups=[{"group_id": "team", "member_ids": ["ann", "bo"]}],
        record_shares=[
            {
                "object_type": "Case",
                "record_id": str(n),
                "principal_id": principal,
            }
            for principal in ids_by_principal
            for n in ids_by_principal[principal]
        ],
    )

    estimates = dict(collect_rows(visibility.approx_visible_records(spark, warehouse)))

    assert estimates == pytest.approx({"ann": 100_000, "bo": 60_000}, rel=0.05)


def test_field_cardinality(spark, warehouse):
    exact = (
        connect_duckdb(warehouse).sql(changes_sql.EXACT_FIELD_CARDINALITY).fetchall()
    )

    estimates = {
        row[:3]: row[3]
        for row in collect_rows(changes.approx_field_cardinality(spark, warehouse))
    }

    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


def test_field_cardinality_handles_many_distinct_values_empty_strings_and_nulls(spark):
    df = spark.range(300_000).selectExpr(
        "'T' AS object_type",
        "string(id) AS many",
        "'' AS empty",
        "string(NULL) AS none",
    )

    estimates = {
        field: count
        for _, field, _, count in collect_rows(
            field_cardinality(df, ["many", "empty", "none"])
        )
    }

    assert estimates == {
        "many": pytest.approx(300_000, rel=0.05),
        "empty": 1,
        "none": 0,
    }


def test_arrival_lag(spark, warehouse):
    versions = collect_rows(
        read_table(spark, warehouse, "record_versions").select(
            "object_type", "system_modstamp", "arrived_at"
        )
    )

    estimates = collect_rows(changes.approx_arrival_lag(spark, warehouse))

    assert {row[0] for row in estimates} == {row[0] for row in versions}
    for object_type, delivery_count, *quantiles in estimates:
        lags = [
            (arrived_at - modified_at) // timedelta(seconds=1)
            for version_object_type, modified_at, arrived_at in versions
            if version_object_type == object_type
        ]
        assert delivery_count == len(lags)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert estimate in lags
            assert (
                sum(lag <= estimate for lag in lags)
                >= (probability - 0.005) * delivery_count
            )
            assert (
                sum(lag < estimate for lag in lags)
                <= (probability + 0.005) * delivery_count
            )
