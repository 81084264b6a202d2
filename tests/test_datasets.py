"""Tests for manifest-driven loading of typed datasets. The invalid cells are synthetic test data."""

import json
from datetime import date
from decimal import Decimal

import pytest

from sightline import DataError
from sightline.jobs.datasets import load_dataset
from sightline.operators.manifests import ManifestColumn, convert_rows, parse_manifest
from tests.support import assert_rows, at, write_text, write_warehouse

MANIFEST = json.dumps(
    {
        "columns": [
            {"source": "Id", "target": "id", "type": "string", "required": True},
            {"source": "Unit.Price", "target": "price", "type": "decimal(6,2)"},
        ]
    }
)


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        ("int", {"-7": -7}, ["2147483648", " 1", "1.0", ""]),
        ("double", {"1.5e3": 1500.0}, ["NaN", "1,5"]),
        ("decimal(4,1)", {"-123.4": Decimal("-123.4")}, ["1234", "1.25"]),
        ("boolean", {"false": False}, ["TRUE", "yes"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-02-29T00:00:00Z"],
        ),
        (
            "timestamp",
            {"2024-01-31T09:05:00Z": at("2024-01-31T09:05:00")},
            ["2024-01-31T24:00:00Z", "2024-01-31"],
        ),
    ],
)
def test_convert_rows_casts_strictly(spark, kind, good, bad):
    cells_df = spark.createDataFrame(
        [(text,) for text in [None, *good, *bad]], "cell string"
    )

    converted_df = convert_rows(
        cells_df, [ManifestColumn("cell", "value", kind)], ["cell"]
    )

    expected = [
        (None, None, None),
        *((text, value, None) for text, value in good.items()),
    ]
    assert_rows(converted_df, expected + [(text, None, "cell") for text in bad])


def test_load_dataset_quarantines_rejected_rows_and_is_idempotent(spark, tmp_path):
    manifest_setting = {"uri": "/t/metadata/manifest_items", "body": MANIFEST}
    load_kwargs = {
        "source": write_text(
            tmp_path / "items.csv", 'Unit.Price,Id\n1.5,a\n,b\ncheap,c\ncheap,\n1,"d\n'
        ),
        "output": str(tmp_path / "datasets"),
        "reports": str(tmp_path / "reports"),
        "warehouse": write_warehouse(
            tmp_path / "warehouse", service_objects=[manifest_setting]
        ),
        "tenant": "t",
    }

    for _ in range(2):
        load_dataset(spark, dataset="items", **load_kwargs)

    assert_rows(
        spark.read.parquet(str(tmp_path / "datasets/items")),
        [("a", Decimal("1.50")), ("b", None)],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "reports/rejected_lines"))
    assert_rows(
        rejected_df.select("line_text", "failed_column"),
        [("cheap,c", "Unit.Price"), ("cheap,", "Id")],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "reports/malformed_lines")).select(
            "line_text"
        ),
        [('1,"d',)],
    )
    with pytest.raises(DataError, match="no manifest"):
        load_dataset(spark, dataset="other", **load_kwargs)


@pytest.mark.parametrize(
    ("dataset", "source"), [("", "items.csv"), ("items", ""), ("../items", "items.csv")]
)
def test_load_dataset_requires_valid_name_and_source_path(spark, dataset, source):
    with pytest.raises(ValueError, match="must not be empty|cannot be the name"):
        load_dataset(
            spark,
            dataset=dataset,
            source=source,
            output="o",
            reports="r",
            manifest=MANIFEST,
        )


@pytest.mark.parametrize("manifest", ["{}", MANIFEST.replace("string", "text")])
def test_parse_manifest_rejects_invalid_manifest(manifest):
    with pytest.raises(
        ValueError, match="columns must not be empty|unknown type 'text'"
    ):
        parse_manifest(manifest)
