"""Tests that field logs contain every entry, regardless of the per-task limit on concurrent file writers."""

import pytest
from pyspark.sql.functions import col, lit

from sightline.operators.history import unpivot_fields
from sightline.runtime import unless_set
from sightline.sources import extracts
from tests.support import assert_rows

FIELDS = ("a", "b", "c", "d")


@pytest.mark.parametrize("open_logs", [2, 8])
def test_writes_all_entries_regardless_of_concurrent_writer_limit(
    spark, tmp_path, monkeypatch, open_logs
):
    monkeypatch.setattr(extracts, "OPEN_LOGS", open_logs)
    df = spark.range(5, numPartitions=1).selectExpr(
        "id", *(f"'{name}' || id AS {name}" for name in FIELDS)
    )
    literals = [
        lit("x").alias(name) for name in ("system_modstamp", "source", "extract")
    ]

    extracts.write_field_logs(
        unpivot_fields(df, FIELDS, [col("id").alias("record_id"), *literals]),
        str(tmp_path),
    )

    logs_df = extracts.read_field_logs(spark, str(tmp_path)).select(
        "field", "value", "record_id"
    )
    assert_rows(
        logs_df, [(name, f"{name}{n}", str(n)) for name in FIELDS for n in range(5)]
    )


def test_unless_set_preserves_existing_config_and_unsets_its_default_on_exit(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"

    with unless_set(spark, conf_key, "3"):
        with unless_set(spark, conf_key, "9"):
            assert spark.conf.get(conf_key) == "3"
        assert spark.conf.get(conf_key) == "3"
    assert spark.conf.get(conf_key, None) is None
