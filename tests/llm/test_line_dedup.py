"""Test fuzzy line deduplication against brute-force pairwise comparison."""

import random
from itertools import combinations, product

import pytest

from sightline.llm import line_dedup
from sightline.llm.line_dedup import (
    dedup_lines,
    normalize_lines,
    compute_simhash_blocks,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_corpus,
    apply_random_edits,
    edge_case_rows,
    random_words,
)
from tests.support import LARGE_SCALE_CONF, assert_rows, collect_rows, settings


def word_edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_word in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_word != right_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def brute_force_dedup(docs_df, rows, threshold_pct=80):
    lines = sorted(
        collect_rows(normalize_lines(docs_df).select("doc", "line_no", "words"))
    )
    labels = list(range(len(lines)))
    for a, b in combinations(range(len(lines)), 2):
        left = lines[a][2].split()
        right = lines[b][2].split()
        if labels[a] != labels[b] and 100 * word_edit_distance(left, right) <= (
            100 - threshold_pct
        ) * max(len(left), len(right)):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    duplicate_keys = {
        lines[i][:2] for i in range(len(lines)) if labels.index(labels[i]) < i
    }
    return [
        (
            doc_id,
            "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if (doc_id, line_no) not in duplicate_keys
            ),
        )
        for doc_id, text in rows
    ]


def count_shuffled_rows(plan):
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return count_shuffled_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_simhash_bits_are_majority_vote_of_feature_hashes(spark):
    rng = random.Random(1)
    lines_df = normalize_lines(
        create_corpus(
            spark,
            [(count, " ".join(random_words(rng, count))) for count in (1, 2, 7, 3000)],
        )
    )
    features_df = lines_df.selectExpr(
        "line",
        "array_distinct(transform(split(words, ' '), word -> xxhash64(xxhash64(word)))) AS hashes",
    )
    for hashes, blocks in collect_rows(
        features_df.join(compute_simhash_blocks(lines_df, 2, 32), "line").select(
            "hashes", "blocks"
        )
    ):
        simhash = sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
        assert blocks == divmod(simhash, 2**32)


@pytest.mark.parametrize("conf", [{}, LARGE_SCALE_CONF])
def test_dedup_matches_brute_force(spark, conf):
    rng = random.Random(2)
    originals = [random_words(rng, rng.randint(20, 60)) for _ in range(4)]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3))
        for _ in range(120)
    ]
    lines += [rng.sample(originals[0], len(originals[0])) for _ in range(5)]
    lines += [rng.choices(["tick", "tock"], k=rng.randint(3, 16)) for _ in range(80)]
    rng.shuffle(lines)
    rows = [
        (doc_id, "\n".join(map(" ".join, lines[doc_id::40]))) for doc_id in range(40)
    ]
    docs_df = create_corpus(spark, rows)
    expected = brute_force_dedup(docs_df, rows)
    assert sum(len(text.splitlines()) for _, text in expected) < 0.75 * len(
        set(map(tuple, lines))
    )
    with settings(spark, conf):
        assert_rows(dedup_lines(docs_df).select("doc_id", "text"), expected)


@pytest.mark.parametrize("percent", [80, 40])
def test_detects_all_pairs_at_similarity_threshold(spark, percent):
    rng, rows = random.Random(3), []
    for length, edit_type in product(
        (4, 5, 9, 10, 20, 41), ("replace", "insert", "delete")
    ):
        line = random_words(rng, length)
        variant, num_edits = list(line), length * (100 - percent) // (
            percent if edit_type == "insert" else 100
        )
        for pos in (
            length * (2 * i + 1) // (2 * num_edits) for i in reversed(range(num_edits))
        ):
            variant[pos : pos + (edit_type != "insert")] = random_words(
                rng, edit_type != "delete"
            )
        rows.append((len(rows), f"{' '.join(line)}\n{' '.join(variant)}"))
    docs_df = create_corpus(spark, rows)
    expected = brute_force_dedup(docs_df, rows, percent)
    assert not any("\n" in text for _, text in expected)
    assert_rows(dedup_lines(docs_df, percent / 100).select("doc_id", "text"), expected)


def test_partially_overlapping_lines_are_not_paired_with_entire_cluster(
    spark, monkeypatch
):
    rng, candidate_counts = random.Random(5), []
    original = random_words(rng, 40)
    cluster = [original] + [apply_random_edits(rng, original, 2) for _ in range(100)]
    overlapping_lines = [random_words(rng, 12) + original[12:] for _ in range(10)]
    rows = list(enumerate(map(" ".join, cluster + overlapping_lines)))
    verify = line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count()) or verify(*args),
    )

    unchanged_df = (
        dedup_lines(create_corpus(spark, rows))
        .filter("n_removed_lines = 0")
        .select("doc_id", "text")
    )

    assert_rows(unchanged_df, rows[:1] + rows[len(cluster) :])
    assert candidate_counts[-1] < len(cluster) * len(overlapping_lines) / 4


def test_prunes_dissimilar_lines_without_shuffling_one_row_per_word(spark, monkeypatch):
    rng = random.Random(7)
    shuffled_counts = []
    materialize = line_dedup.materialize
    rows = [(doc_id, " ".join(random_words(rng, 1000))) for doc_id in range(100)]
    short_line = random_words(rng, 20)
    rows += [(100, " ".join(short_line)), (101, " ".join(short_line[1:]))]

    def materialize_with_metrics(df):
        df.collect()
        shuffled_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", materialize_with_metrics)

    assert_rows(
        dedup_lines(create_corpus(spark, rows)).select("doc_id", "text"),
        [*rows[:-1], (101, "")],
    )
    assert 0 < sum(shuffled_counts) < 20_000


def test_pairs_near_duplicates_without_one_row_per_shared_ngram(spark, monkeypatch):
    rng = random.Random(8)
    materialized_counts = []
    shuffled_counts = []
    materialize = line_dedup.materialize
    originals = [random_words(rng, 1000) for _ in range(30)]
    rows = list(
        enumerate(
            map(
                " ".join,
                originals + [apply_random_edits(rng, line, 20) for line in originals],
            )
        )
    )

    def materialize_with_metrics(df):
        materialized_counts.append(len(df.collect()))
        shuffled_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", materialize_with_metrics)

    deduped_df = dedup_lines(create_corpus(spark, rows)).select("doc_id", "text")

    assert_rows(
        deduped_df,
        [(doc_id, text if doc_id < len(originals) else "") for doc_id, text in rows],
    )
    assert sum(shuffled_counts) < 10_000
    assert max(materialized_counts) < 1_000


def test_dedup_matches_brute_force_near_threshold(spark):
    rng = random.Random(6)
    original = random_words(rng, 25)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, rng.randint(1, 14))))
        for doc_id in range(150)
    ]
    docs_df = create_corpus(spark, rows)
    assert_rows(
        dedup_lines(docs_df).select("doc_id", "text"), brute_force_dedup(docs_df, rows)
    )


def test_handles_normalization_ordering_edge_cases_and_long_lines(spark):
    long_line = list(map("".join, product("abcdefghijklmno", repeat=4)))
    rows = [
        (2, "Page 7 of 12!\n\n---\nOwn line\nown   LINE."),
        (1, "page 1 of 3\n\n---"),
        (None, "Own line\nlast"),
        (3, " ".join(long_line)),
        (4, " ".join([*long_line[:20_000], "changed", *long_line[20_001:]])),
    ]
    expected = [
        (2, "\n---\nOwn line", 2),
        (*rows[1], 0),
        (None, "last", 1),
        (*rows[3], 0),
        (4, "", 1),
    ]
    expected += [
        (doc_id, "", 1) if doc_id == 9005 else (doc_id, text, 0)
        for doc_id, text in edge_case_rows()
    ]
    deduped_df = dedup_lines(create_corpus(spark, rows + edge_case_rows()))
    assert_rows(
        deduped_df,
        [
            (doc_id, text, *CONFLICTING_COLUMNS, num_removed)
            for doc_id, text, num_removed in expected
        ],
    )


def test_long_lines_match_within_threshold_despite_large_word_shifts(spark):
    rng, rows, expected = random.Random(4), [], []
    for doc_id, (length, shift, num_removed) in enumerate(
        [(5000, 60, 1), (1000, 250, 1), (1000, 251, 0)]
    ):
        line = random_words(rng, length)
        rows.append((doc_id, f"{' '.join(line)}\n{' '.join(line[-shift:] + line)}"))
        expected.append((doc_id, num_removed))
    assert_rows(
        dedup_lines(create_corpus(spark, rows)).select("doc_id", "n_removed_lines"),
        expected,
    )


def test_numeric_lines_are_deduplicated_only_on_exact_match(spark):
    # The dates and numbers are synthetic test data.
    rows = [
        (1, "2024-01-05\n1 2 3 4 5\n---"),
        (2, " 2024-01-05\r\n2024-01-06\n1 2 3 4 5\n1 2 3 4 6\n---"),
    ]
    deduped_df = dedup_lines(create_corpus(spark, rows)).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert_rows(deduped_df, [(*rows[0], 0), (2, "2024-01-06\n1 2 3 4 6\n---", 2)])


def test_empty_corpus_returns_no_rows(spark):
    assert_rows(dedup_lines(create_corpus(spark, [])), [])
