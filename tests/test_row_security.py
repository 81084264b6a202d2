"""Tests that row filters return the same rows on every code path and scale with grants, not logins times facts."""

import re
from decimal import Decimal

import pytest

from sightline.operators import row_security
from sightline.plans import filters, filters_sql
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    assert_rows,
    at,
    physical_plan,
    settings,
    write_warehouse,
)


def version(
    index, territory, product_line, stage="Open", amount=Decimal(1), **overrides
):
    fields = {
        "territory": territory,
        "product_line": product_line,
        "stage": stage,
        "amount": amount,
    }
    return {
        "delivery_id": index,
        "record_id": f"r{index}",
        "system_modstamp": at("2024-01-01"),
        **fields,
        **overrides,
    }


def make_grant(login, territory, product_line):
    return {"login": login, "territory": territory, "product_line": product_line}


def test_logins_without_territory_filter_do_not_fan_out_join(
    spark, tmp_path, monkeypatch
):
    warehouse = write_warehouse(
        tmp_path,
        record_versions=[version(i, f"t{i}", "tools") for i in range(200)],
        filter_grants=[
            make_grant("all", None, None),
            make_grant("tools", None, "tools"),
            make_grant("one", "t7", "tools"),
        ],
    )
    results, real_join = [], row_security.spread_join
    monkeypatch.setattr(
        row_security,
        "spread_join",
        lambda *args, **kw: results.append(real_join(*args, **kw)) or results[-1],
    )

    totals = filters.filtered_stage_totals(spark, warehouse)

    assert_rows(
        totals,
        [("all", "Open", 200, 200), ("tools", "Open", 200, 200), ("one", "Open", 1, 1)],
    )
    assert [joined_df.count() for joined_df in results] == [3]


def test_small_product_line_filter_does_not_shuffle_matches(spark, tmp_path):
    grants = [make_grant(f"login{i}", "north", "tools") for i in range(20)]
    warehouse = write_warehouse(
        tmp_path, record_versions=[version(1, "north", "tools")], filter_grants=grants
    )

    with settings(spark, LARGE_SCALE_CONF | {"spark.sightline.broadcastBytes": "100"}):
        plan = physical_plan(filters.filtered_stage_totals(spark, warehouse))

    assert "_left_slice" in plan and not re.search(
        r"hashpartitioning\(login#\d+, _value", plan
    )


@pytest.mark.parametrize("tuning", [{}, LARGE_SCALE_CONF], ids=["broadcast", "tiled"])
def test_filters_match_sql_with_long_value_lists_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, tuning
):
    monkeypatch.setattr(row_security, "LISTED_VALUES", 1)
    value_pairs = [
        (territory, line)
        for territory in ("north", "south", "", None)
        for line in ("a", "b", "c", "", None)
    ]
    versions = [
        version(i, *pair, stage=["Open", None][i % 2])
        for i, pair in enumerate(value_pairs * 3)
    ]
    versions += [
        version(100, "west", "a", amount=None),
        version(101, "south", "b", record_id="r0"),
        version(102, "north", "b", record_id="r1", is_deleted="true"),
    ]
    grants = [make_grant(f"login{i}", *pair) for i, pair in enumerate(value_pairs)] * 2
    grants += [
        make_grant("long", "north", "a"),
        make_grant("long", "", "b"),
        make_grant("long", None, "unknown"),
    ]
    grants += [
        make_grant("lines", None, "a"),
        make_grant("lines", None, ""),
        make_grant("west", "west", None),
        make_grant(None, "", "a"),
    ]
    warehouse = write_warehouse(
        tmp_path, record_versions=versions, filter_grants=grants
    )

    with settings(spark, tuning):
        totals = filters.filtered_stage_totals(spark, warehouse)
        records = filters.apply_filters(spark, warehouse)

        assert_matches_sql(totals, filters_sql.FILTERED_STAGE_TOTALS, warehouse)
        assert_matches_sql(records, filters_sql.APPLY_FILTERS, warehouse)


@pytest.mark.parametrize(
    "tables",
    [
        {"record_versions": [version(1, "north", "a")]},
        {"filter_grants": [make_grant("all", None, None)]},
    ],
)
def test_totals_are_empty_when_records_or_grants_are_missing(spark, tmp_path, tables):
    assert_rows(
        filters.filtered_stage_totals(spark, write_warehouse(tmp_path, **tables)), []
    )


def test_subtotals_apply_all_subsequent_label_filters(spark):
    facts = spark.range(16).selectExpr(
        "id % 2 AS a", "id div 2 % 2 AS b", "id div 4 % 2 AS c", "1 AS facts"
    )
    labels_by_login = {"abc": "abc", "ac": "ac", "bc": "bc", "c": "c"}
    grants = [
        (login, label, "1")
        for login, labels in labels_by_login.items()
        for label in labels
    ]
    grants = spark.createDataFrame(
        grants, "login string, label_name string, value string"
    )

    subtotals = row_security.apply_filters(
        facts, grants, {name: name for name in "abc"}, summed=["facts"]
    )

    assert subtotals.columns == ["login", "facts"]
    assert_rows(
        subtotals.groupBy("login").sum("facts"),
        [("abc", 2), ("ac", 4), ("bc", 4), ("c", 8)],
    )
