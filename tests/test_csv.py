"""Tests for CSV cell parsing, file I/O and uploads. The malformed lines are synthetic test data."""

import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from sightline import DataError
from sightline.functions.cells import is_well_formed, join_cells, split_cells
from sightline.sources import uploads
from sightline.sources.csv_files import (
    read_csv,
    write_csv,
    write_split_by_encoding,
    write_ragged_csv,
)
from tests.odd_warehouse import TEXTS
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    read_csv_rows,
    physical_plan,
    collect_rows,
    settings,
    write_text,
)

EDGE_CASE_VALUES = [
    *TEXTS,
    "\r",
    "\n",
    "\t",
    '"',
    '""',
    "#not a comment",
    "\x00",
    '"\x00,',
    '\\"',
    "x" * 50_000,
]

cells = st.none() | st.text(alphabet='a ,"\r\n\\é😀', max_size=5)


@given(st.lists(st.lists(cells, min_size=1, max_size=6), min_size=40, max_size=60))
@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
def test_join_and_split_cells_round_trip(spark, records):
    df = spark.createDataFrame([(record,) for record in records], "cells array<string>")
    line = join_cells(col("cells"))

    assert_rows(
        df.select(is_well_formed(line), split_cells(line)),
        [(True, record) for record in records],
    )


def test_wide_record_with_long_cell_round_trips(spark):
    record = ['"', None, "a,b"] * 20_000 + ['""x' * 100_000]
    df = spark.createDataFrame([(record,)], "cells array<string>")

    assert_rows(df.select(split_cells(join_cells(col("cells")))), [(record,)])


def test_is_well_formed_rejects_invalid_quoting(spark):
    lines_df = spark.createDataFrame(
        [(line,) for line in ('"a', 'a"b', '"a"b', ' "a"', "a\nb", "a\n", '"""', None)],
        "line string",
    )

    assert lines_df.filter(is_well_formed(col("line"))).isEmpty()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_csv_round_trip_preserves_special_characters_nulls_and_empty_strings(
    spark, tmp_path, compression
):
    rows = [(text, "middle", text) for text in EDGE_CASE_VALUES]

    write_csv(
        spark.createDataFrame(rows, "a string, b string, c string"),
        str(tmp_path / "out"),
        compression=compression,
    )

    assert_rows(read_csv(spark, str(tmp_path / "out")), rows)
    assert read_csv_rows(tmp_path / "out", ["a", "b", "c"]) == sorted(
        [cell or "" for cell in row] for row in rows
    )


def test_only_encodable_rows_are_written_as_latin_1(spark, tmp_path):
    df = spark.createDataFrame([(1, "café"), (2, "Ā")], "id int, text string").coalesce(
        1
    )

    write_split_by_encoding(df, str(tmp_path))

    assert (
        next((tmp_path / "ISO-8859-1").glob("part-*")).read_bytes()
        == b"id,text\n1,caf\xe9\n"
    )
    assert read_csv_rows(tmp_path / "UTF-8", ["id", "text"]) == [["2", "Ā"]]


def test_mismatched_headers_are_rejected_or_resolved_by_name(spark, tmp_path):
    write_text(tmp_path / "one.csv", "a,b\n1,2\n")
    write_text(tmp_path / "two.csv", "b,a\n4,3\n")

    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path)).collect()
    assert_rows(
        uploads.parse_rows_with_header(
            uploads.read_lines(spark, str(tmp_path)), ["a", "b"]
        ).select("a", "b"),
        [("1", "2"), ("3", "4")],
    )


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    write_text(tmp_path / "notes.txt", "keep me")

    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_ragged_csv_round_trips_with_input_splits_inside_cells(spark, tmp_path):
    rng = random.Random(3)
    edge_cases = [*TEXTS, "\n", '\n"\n', '",\n,"', "a\n\nb\n", "\r"]
    rows = [
        (f"key{n}", rng.choices(edge_cases, k=rng.randint(0, 6))) for n in range(200)
    ]
    write_ragged_csv(
        spark.createDataFrame(rows, "k string, v array<string>").coalesce(2),
        str(tmp_path),
        ["k"],
        "v",
    )

    with settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.files.maxPartitionBytes": "500"}
    ):
        parsed_df = uploads.with_cells(uploads.read_lines(spark, str(tmp_path)))

        assert_rows(
            parsed_df.select("cells"), [([key, *values],) for key, values in rows]
        )


def test_unbalanced_quote_invalidates_only_its_own_line(spark, tmp_path):
    lines = [
        "a,1",
        '"never closed,2',
        "b,3",
        'c,"two\r\nlines"',
        "",
        'd"e,4',
        '"open at the end',
        "é,5",
    ]
    path = write_text(tmp_path / "upload.csv", "\r\n".join(lines), encoding="latin-1")

    lines_df = uploads.read_lines(spark, path, encoding="ISO-8859-1")

    assert [
        text
        for (text,) in collect_rows(lines_df.orderBy("line_id").select("line_text"))
    ] == lines
    assert_rows(
        uploads.malformed_lines(lines_df).select("line_text"),
        [(lines[1],), (lines[5],), (lines[6],)],
    )


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    path = write_text(tmp_path / "upload.csv", '"a",b\n1,2\n', encoding="utf-8-sig")

    assert_rows(
        uploads.parse_rows_with_header(uploads.read_lines(spark, path), ["a"]).select(
            "a"
        ),
        [("1",)],
    )
    assert_rows(read_csv(spark, path).select("a"), [("1",)])


@pytest.mark.parametrize("text", ["one line", 'two\n"lines"', "bare\rreturn"])
def test_large_upload_is_partitioned_and_preserves_row_order(spark, tmp_path, text):
    rows = [(str(n), [text, None, ""][n % 3]) for n in range(300)]
    write_csv(
        spark.createDataFrame(rows, "line_id string, `a.b` string").coalesce(1),
        str(tmp_path),
    )
    small_partition_conf = {"spark.sql.files.maxPartitionBytes": "500"}

    with settings(spark, {**LARGE_SCALE_CONF, **small_partition_conf}):
        upload_df = uploads.read_upload(
            spark, str(tmp_path), position_column="position"
        )

        assert upload_df.select(spark_partition_id()).distinct().count() > 2
        assert collect_rows(upload_df.orderBy("position").drop("position")) == rows


def test_joined_lines_are_not_rescanned_for_quotes_or_headers(
    spark, tmp_path, monkeypatch
):
    rows = [("1", "two\nlines"), *((str(n), "one line") for n in range(2, 200))]
    path = write_text(
        tmp_path / "upload.csv", "a,b\n" + "".join(f'{a},"{b}"\n' for a, b in rows)
    )
    captured = []
    materialize = uploads.materialize_measured
    monkeypatch.setattr(
        uploads,
        "materialize_measured",
        lambda df, **kw: captured.append(df) or materialize(df, **kw),
    )

    assert_rows(uploads.read_upload(spark, path), rows)

    _, lines_df, headers_df = captured
    assert "partial_sum(odd" not in physical_plan(lines_df)
    parts = [pq.read_table(file_path) for file_path in headers_df.inputFiles()]
    assert sum(len(part) for part in parts if any(part["leads"].to_pylist())) == 2
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(leads,true)" in physical_plan(headers_df)


INVALID_UPLOADS = {
    "different headers": ([b'a,b\n1,"x\ny"\n', b"a,c\n2,3\n"], "different headers"),
    "a quote inside a bare cell": (
        [b'a,b\n1,5" disk\n2,"x\ny"\n'],
        "lines are not CSV",
    ),
    "a stray quote": ([b'a,b\n1,"stray\n2,fine\n3,"quoted"\n'], "lines are not CSV"),
    "line ends of CR alone": ([b"a,b\r1,2\r3,4\r"], "lines are not CSV"),
    "an invalid byte": ([b"a,b\n1,\xff\n"], "lines are not CSV"),
    "an invalid byte inside a broken cell": (
        [b'a,b\n1,"x\n\xff\ny"\n'],
        "lines are not CSV",
    ),
    "two quotes that only open": ([b'a,b\n1,"x\n2,fine\n3,"y\n'], "lines are not CSV"),
    "a quote closed in the next file": (
        [b'a,b\n1,"x\n', b'a,b\ny"\n'],
        "lines are not CSV",
    ),
    "a quote closed before it opens": ([b'a,b\n1,x"\n2,"y\n'], "lines are not CSV"),
    "broken cells side by side": (
        [b'a,b\n"x\n\n""y""\n","z\n"\n"\n",\n1,2\n'],
        [('x\n\n"y"\n', "z\n"), ("\n", None), ("1", "2")],
    ),
    "empty lines above a header": (
        [b'\n\r\n\n\r\n\n\n\r\na,b\n"x\ny",1\n', b"\r\n", b""],
        [("x\ny", "1")],
    ),
    "a header with a line break": (
        [b'"a\n\nb",c\n1,2\n', b'\n"a\n\nb",c\n3,4\n'],
        [("1", "2"), ("3", "4")],
    ),
    "repeated, null and header-like rows": (
        [b'a,b\n,\na,b\n"x\ny",""\n"x\ny",""\n,\n'],
        [(None, None), ("a", "b"), ("x\ny", ""), ("x\ny", ""), (None, None)],
    ),
    "a bad line far below a broken cell": (
        [b'a,b\n1,"x\ny"\n2,3\n4,5\n6,a"b"c\n'],
        "lines are not CSV",
    ),
    "no header": ([b"\n\n"], "has no header"),
    "CRLF in a cell": ([b'a,b\r\n1,"x\r\ny"\r\n'], [("1", "x\r\ny")]),
    "a line of spaces": (
        [b"a,b\n   \n\n1,2,3\n", b'"a",b'],
        [("   ", None), ("1", "2")],
    ),
}


@pytest.mark.parametrize("case", INVALID_UPLOADS)
@pytest.mark.parametrize("bytes_per_task", ["7", "128m"])
def test_read_upload_is_independent_of_partition_size(
    spark, tmp_path, case, bytes_per_task
):
    contents, expected = INVALID_UPLOADS[case]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": bytes_per_task}):
        if isinstance(expected, str):
            with pytest.raises(DataError, match=expected):
                uploads.read_upload(spark, str(tmp_path))
        else:
            assert_rows(uploads.read_upload(spark, str(tmp_path)), expected)
