"""Test the corpus pipeline's command-line entry point on a synthetic corpus."""

import random

import pytest
from sightline.llm import corpus
from sightline.llm.__main__ import main
from tests.llm.support import random_words


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus with content for each stage to remove, and return its path and the expected output texts."""
    rng = random.Random(1)
    warehouse = tmp_path_factory.mktemp("corpus")
    clean_texts = {doc_id: " ".join(random_words(rng, 120)) for doc_id in range(30)}
    benchmark_item = " ".join(random_words(rng, 30))
    footer = "Thanks for reading this page"
    rewrapped = "\n".join(
        " ".join(clean_texts[5].split()[i : i + 20]) for i in range(0, 120, 20)
    )
    texts = clean_texts | {
        1: f"{clean_texts[1]}\n{footer}",
        2: f"{clean_texts[2]}\n{footer}!",
        3: f"{clean_texts[3]} {benchmark_item}",
    }
    texts |= {40: clean_texts[4], 41: rewrapped, 42: "too short", 43: None}
    texts |= {doc_id: "### ".join(random_words(rng, 60)) for doc_id in range(50, 60)}
    tables = {
        "documents": [(doc_id, text, "en", None, 0) for doc_id, text in texts.items()],
        "labels": [
            (doc_id, int(doc_id < 50), 0) for doc_id in (*range(20), *range(50, 56))
        ],
        "benchmark": [(1, benchmark_item)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, corpus.TABLE_SCHEMAS[name]).coalesce(
            2
        ).write.parquet(str(warehouse / f"{name}.parquet"))
    return str(warehouse), {
        doc_id: text
        for doc_id, text in (clean_texts | {1: texts[1]}).items()
        if doc_id != 3
    }


def test_cli_runs_query(spark, planted, tmp_path):
    main(["quality_verdicts", planted[0], str(tmp_path)])

    assert spark.read.parquet(str(tmp_path)).filter("kept").count() == 32
