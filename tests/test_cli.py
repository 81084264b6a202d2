"""Test the command-line interface."""

import json
from pathlib import Path

import pytest

from sightline import cli
from sightline.jobs.filters import SyncOptions
from sightline.operators.grants import Label
from sightline.sources.crm import ModelFiles
from tests.support import at, read_csv_rows, write_text


@pytest.fixture
def run(spark, tmp_path):
    def run_export(**parameters):
        source = write_text(tmp_path / "users.csv", "ID,MANAGERID\nA,\nB,A\n")
        paths = {
            "source": source,
            "output": str(tmp_path / "output"),
            "reports": str(tmp_path / "reports"),
        }
        return cli.main(
            [
                "export-hierarchy",
                write_text(tmp_path / "job.json", json.dumps(paths | parameters)),
            ]
        )

    return run_export


def test_runs_job_from_parameter_file(run, tmp_path):
    assert run(form="lists") == 0
    assert read_csv_rows(tmp_path / "output") == [["A", "B", "A"], ["B", "B"]]


def test_runs_predefined_query_by_name(spark, sample_warehouse, tmp_path, capsys):
    def run_query(name):
        parameters = {
            "query": name,
            "warehouse": sample_warehouse,
            "output": str(tmp_path / "output"),
        }
        return cli.main(
            ["run-query", write_text(tmp_path / "job.json", json.dumps(parameters))]
        )

    assert run_query("filters.label_cardinality") == 0
    assert spark.read.parquet(str(tmp_path / "output")).columns[0] == "label_name"
    assert run_query("filters.labels") == 1
    assert "label_cardinality" in capsys.readouterr().err


def test_failed_job_prints_error_to_stderr(run, capsys, tmp_path):
    assert run(form="tree") == 1
    assert "form must be one of pairs, lists, levels" in capsys.readouterr().err
    assert run(form="pairs", source=str(tmp_path / "absent.csv")) == 1
    assert "Path does not exist" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("parameters", "message"),
    [
        ({"form": "pairs", "colour": "red"}, "colour"),
        ({}, "form"),
        ({"form": "pairs", "strict": "false"}, "strict"),
    ],
)
def test_validation_error_includes_parameter_name(run, capsys, parameters, message):
    with pytest.raises(SystemExit, match="2"):
        run(**parameters)
    assert message in capsys.readouterr().err


def test_parses_parameters_into_dataclasses_and_datetimes():
    def parse_arguments(job, **parameters):
        return cli.parse_job_arguments(cli.JOBS[job], parameters)

    paths = dict.fromkeys(("source", "tenant", "warehouse", "state", "reports"), "x")
    sync_args = parse_arguments(
        "sync-user-filters",
        labels=[{"name": "dept", "column": 2}],
        options={"dry_run": True},
        **paths
    )

    assert (sync_args["labels"], sync_args["options"]) == (
        [Label("dept", 2)],
        SyncOptions(dry_run=True),
    )
    assert parse_arguments("export-visibility", model={"folder": "f"}, object_types=[])[
        "model"
    ] == ModelFiles("f")
    assert parse_arguments(
        "extract-full", warehouse="w", output="o", run_at="2024-03-01T00:00:00Z"
    )["run_at"] == at("2024-03-01")


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "a JSON file with the keys" in capsys.readouterr().out


@pytest.mark.parametrize(
    "example",
    sorted(Path(__file__).parents[1].glob("examples/*.json")),
    ids=lambda path: path.stem,
)
def test_example_parameter_files_are_valid(example):
    assert cli.parse_job_arguments(
        cli.JOBS[example.stem], json.loads(example.read_text())
    )
