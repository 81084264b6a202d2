"""Synthetic corpus generators and edge-case rows that every operator must handle."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import LARGE_SCALE_CONF

# Forces a small corpus to produce many blocks, multiple aggregation levels and split groups.
TINY_BLOCKS_CONF = LARGE_SCALE_CONF | {
    "spark.sightline.llm.blockBytes": "12000",
    "spark.sightline.llm.fanOut": "3",
}

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "doc",
    "version",
    "row",
    "line",
    "words",
    "score",
    "kept",
    "spans",
    "counts",
    "a.b",
)

_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze ñé öl".split()


def random_words(rng, count):
    """Generate ``count`` synthetic words."""
    return [
        rng.choice(["the", "of", "and"]) if rng.random() < 0.2 else random_word(rng)
        for _ in range(count)
    ]


def random_word(rng):
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def apply_random_edits(rng, words, num_edits):
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [random_word(rng)] * rng.randint(0, 1)
    return words


def tokenize(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return [
        token.decode()
        for token in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    ]


def edge_case_rows():
    """Return rows with null and duplicate IDs, an exact duplicate, and null, empty, blank, Unicode and long texts."""
    rng = random.Random(99)
    duplicate_text = " ".join(random_words(rng, 40))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "oNE\n"),
        (9006, "É é 😀\x00   İ ΟΔΟΣ\x1c中文"),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, " ".join(random_words(rng, 30))),
        (9008, " ".join(random_words(rng, 30))),
        (None, " ".join(random_words(rng, 30))),
        (None, None),
        (-5, " ".join(random_words(rng, 20_000))),
    ]


def create_corpus(spark, rows):
    """Create a three-partition DataFrame from ``(doc_id, text)`` rows, adding ``CONFLICTING_COLUMNS``."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(ids), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def read_sample_rows(warehouse, table="documents", columns=("doc_id", "text")):
    """Read a sample table as a list of tuples."""
    rows = pq.read_table(
        f"{warehouse}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
