"""Test the catalog export, catalog update and export planning jobs."""

import pytest

from sightline.jobs.catalog import export_catalog, plan_exports, update_catalog
from tests.support import assert_rows, read_csv_rows, write_text, write_warehouse


@pytest.fixture
def service(spark, tmp_path):
    object_types = {1: "report", 2: "dashboard", 3: "metric", 4: "report"}
    objects = [
        {
            "uri": f"/t/obj/{object_id}",
            "tenant_id": "t",
            "object_type": object_type,
            "title": "old",
            "summary": "old",
            "tabs": ["x", "y"],
        }
        for object_id, object_type in object_types.items()
    ]
    return {
        "warehouse": write_warehouse(tmp_path / "warehouse", service_objects=objects),
        "state": str(tmp_path / "state"),
    }


def test_catalog_updates_are_idempotent_and_appear_in_next_export(
    spark, service, tmp_path
):
    write_text(
        tmp_path / "edits/1.csv",
        "type,uri,title,summary,tags\nreport,/t/obj/1,early,early,early\n",
    )
    write_text(
        tmp_path / "edits/2.csv",
        'title,uri,type\nnew,/t/obj/1,report\nnew,/t/obj/3,metric\nnew,/t/obj/9,report\n"bad\n',
    )

    for _ in range(2):
        update_catalog(
            spark,
            source=str(tmp_path / "edits"),
            reports=str(tmp_path / "reports"),
            **service,
        )
    export_catalog(
        spark,
        output=str(tmp_path / "export"),
        object_types=["report", "metric"],
        **service,
    )

    assert read_csv_rows(
        tmp_path / "export", ["type", "uri", "title", "summary", "tags"]
    ) == [
        ["metric", "/t/obj/3", "old", "old", ""],
        ["report", "/t/obj/1", "new", "", ""],
        ["report", "/t/obj/4", "old", "old", ""],
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "reports/rejected_edits"))
    assert_rows(
        rejected_df.select("uri", "problem"),
        [("/t/obj/3", "other_type"), ("/t/obj/9", "unknown_uri")],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "reports/malformed_lines")).select(
            "line_text"
        ),
        [('"bad',)],
    )


@pytest.mark.parametrize("inline", [False, True])
def test_export_plan_has_one_item_per_report_and_dashboard_tab(
    spark, service, tmp_path, inline
):
    source = write_text(tmp_path / "requests.csv", "t,1, 2,3\nt,1,9\n")
    request_kwargs = (
        {"tenant": "t", "ids": [1, "2", 3, 1, 9]} if inline else {"source": source}
    )

    plan_df = plan_exports(
        spark, output=str(tmp_path / "plan"), **request_kwargs, **service
    )

    assert_rows(
        plan_df.select("item_name", "tab_id"), [("1", None), ("2_0", "x"), ("2_1", "y")]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "plan/unknown_ids")), [("/t/obj/9", "9")]
    )


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (export_catalog, {"output": ""}),
        (update_catalog, {"source": "", "reports": "r"}),
        (plan_exports, {"source": "", "output": "o"}),
    ],
)
def test_empty_path_raises_value_error(spark, service, job, arguments):
    with pytest.raises(ValueError, match="must not be empty"):
        job(spark, **arguments, **service)
