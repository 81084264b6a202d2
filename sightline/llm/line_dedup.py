"""Deduplicate exact and near-duplicate lines using only Spark's built-in functions.

Lines are normalized, and two lines are linked if their word-level edit similarity reaches the threshold. An edit
changes only the few word n-grams that overlap it. A line with too many unique n-grams therefore has no match and
is filtered out, and two similar lines must share an n-gram that is among the rarest of both (prefix filtering).

Lines are bucketed by SimHash block, which groups the closest duplicates, and by their rarest n-grams, which covers
every similar pair. To avoid comparing all pairs in a bucket, each line is first compared with its neighbor by
length, which connects a cluster of near duplicates in linear time. Only lines left outside the bucket's largest
component are then paired with the rest of the bucket. Edit distance is skipped only for pairs that shared an earlier
bucket, have too few n-grams left to share, or have too few words in common, so pruning never changes the clusters.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    decode,
    explode,
    expr,
    floor,
    greatest,
    last,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from sightline import runtime
from sightline.errors import require_choice
from sightline.llm import corpus, word_runs
from sightline.llm.components import connected_components, merge_components
from sightline.llm.corpus import DOC_KEY
from sightline.llm.word_runs import NumberedLines
from sightline.operators.skew import attach, join_many_to_one, spread_join
from sightline.storage.scratch import materialize, release

# Longer lines are first compared chunk by chunk, in linear time. This can overestimate the edit distance, so
# rejected pairs are then compared in full.
ALIGNMENT_CHUNK_WORDS = 500

# N-gram lengths for candidate filtering and bucketing. Longer n-grams are more often unique to a line. Shorter ones
# are less often changed by an edit, so only the rarer ones need a bucket. Neither length affects the result.
_SIEVE_RUN, _BUCKET_RUN = 4, 2

# Above this bucket size, it is worth comparing word bitmaps before computing edit distances.
_SMALL_BUCKET_SIZE = 4
_BITMAP_PARTS = range(16)

# Each 64-bit sum packs the counters for four fingerprint bits into 16-bit lanes.
_LANE_BIT_POSITIONS = range(16)
_LANE_ONES = 0x0001000100010001
# Lines with enough distinct words to overflow a lane share one fingerprint, so they are compared directly.
_MAX_SIMHASH_FEATURES = 2**15 - 1

# A sequence of non-letters that does not start with a space. ASCII letters are listed explicitly for faster matching.
_NON_LETTER_PATTERN = (
    rf"[^ {string.ascii_lowercase}](?<![\p{{L}}\p{{M}}])[^\p{{L}}\p{{M}}]*"
)

# Each word is encoded as a single character from this code point range, which contains no surrogates.
_FIRST_LETTER, _LETTERS = 0x1000, 0xC000

# Intermediate tables hold mostly distinct texts and hashes, so Parquet would build a dictionary only to discard it.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


def dedup_lines(
    docs: DataFrame, similarity: float = 0.8, blocks: int = 8, block_bits: int = 32
) -> DataFrame:
    """Remove all but the first occurrence in each connected component of identical or similar lines.

    Text is split on ``\\n``, and lines are compared in lowercase without punctuation or numbers. The first
    occurrence is the one with the lowest ``doc_id`` and line number. A line with numbers but no letters matches only
    exact duplicates, ignoring surrounding whitespace. Lines with neither are always kept, and null text stays null.
    Null IDs sort last, and different texts with the same ID are ordered by hash. Duplicate rows are treated as one
    document, so they all retain the same lines.

    Args:
        docs: The input corpus.
        similarity: Minimum ``1 - word edits / words of the longer line`` required to link two lines (inclusive).
        blocks: Number of blocks per fingerprint. Fingerprints with a smaller Hamming distance always share a block.
        block_bits: 16, 32 or 64. Wider blocks have fewer collisions. Neither this nor ``blocks`` affects the result.

    Returns:
        All input rows and columns, with duplicate lines removed from ``text`` and ``n_removed_lines`` added.
    """
    require_choice("block_bits", str(block_bits), ("16", "32", "64"))
    if blocks < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "blocks must be positive, and similarity above 0 and at most 1"
        )
    with corpus.lean_storage(docs.sparkSession), corpus.session_settings(
        docs.sparkSession, _NO_DICTIONARY_ENCODING
    ):
        lines = _materialize_normalized_lines(
            docs, _choose_ngram_length(_SIEVE_RUN, similarity)
        )
        line_counts = lines.rows.groupBy("line").agg(
            expr("min(number) AS original"), expr("count(*) AS copies")
        )
        exact_duplicates = materialize(line_counts.filter("copies > 1").drop("copies"))
        near_duplicates = _cluster_similar_lines(
            _find_candidate_lines(lines, exact_duplicates, similarity),
            similarity,
            blocks,
            block_bits,
        )
        components_by_line = (
            exact_duplicates.selectExpr("line", "line AS component")
            .union(near_duplicates)
            .groupBy("line")
        )
        positions = lines.rows.select(*DOC_KEY, "line_no", "line")
        occurrences = join_many_to_one(
            positions,
            components_by_line.agg(expr("min(component) AS component")),
            "line",
            "inner",
        )
        occurrences = occurrences.select(
            struct(*DOC_KEY, "line_no").alias("place"), "component"
        )
        first_occurrences = occurrences.groupBy("component").agg(
            expr("min(place) AS first")
        )
        duplicates = join_many_to_one(
            occurrences, first_occurrences, "component", "inner"
        ).filter("place != first")
        removals = (
            duplicates.select("place.*")
            .groupBy(DOC_KEY)
            .agg(collect_set("line_no").alias("removed"))
        )
        docs_with_removals = corpus.join_results(docs, removals)
        release(lines.table, exact_duplicates)
    text = col("row.text")
    removed_line_numbers = col("removed")
    return corpus.unpack_row(
        docs_with_removals,
        text=when(removed_line_numbers.isNull(), text).otherwise(
            _remove_lines(text, removed_line_numbers)
        ),
        n_removed_lines=coalesce(array_size(removed_line_numbers), lit(0)).cast(
            "bigint"
        ),
    )


def normalize_lines(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY``, ``line_no``, normalized ``words`` and a ``line`` hash for each line with a letter or number.

    A line without letters has no words, so its trimmed text is hashed instead.
    """
    lines = corpus.select_keyed_texts(docs).select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "text")
    )
    cleaned_text = regexp_replace(lower("text"), _NON_LETTER_PATTERN, " ")
    # Emit the words from a generator so that Spark does not recompute them for the filter.
    normalized = lines.select("*", explode(array(trim(cleaned_text))).alias("words"))
    has_words = col("words") != ""
    normalized = normalized.filter(has_words | col("text").rlike(r"\p{N}"))
    words = expr("if(contains(words, '  '), regexp_replace(words, '  +', ' '), words)")
    dedup_key = when(has_words, col("words")).otherwise(
        btrim("text", lit(string.whitespace))
    )
    return (
        normalized.withColumn("words", words)
        .withColumn("line", xxhash64(dedup_key))
        .drop("text")
    )


def compute_simhash_blocks(lines: DataFrame, blocks: int, block_bits: int) -> DataFrame:
    """Return ``line``, ``n_words`` and the SimHash ``blocks`` for each distinct line from ``normalize_lines``."""
    n_hashes = -(-blocks * block_bits // 64)
    features = (
        lines.select("line", "words")
        .dropDuplicates(["line"])
        .selectExpr("line", "split(words, ' ') AS words")
        .selectExpr(
            "line", "array_size(words) AS n_words", "array_distinct(words) AS features"
        )
        .withColumn(
            "features",
            expr(f"if(size(features) > {_MAX_SIMHASH_FEATURES}, array(''), features)"),
        )
    )
    feature_triples = features.selectExpr(
        "*", "explode(sequence(0, size(features) - 1, 3)) AS first"
    ).selectExpr(
        "line",
        "n_words",
        "first",
        "size(features) AS voters",
        *(
            f"xxhash64(get(features, first + {offset})) AS {feature_col}"
            for offset, feature_col in enumerate("abc")
        ),
    )
    partial_counts = feature_triples.selectExpr(
        "line",
        "n_words",
        "voters",
        *(
            f"if(first + {offset} < voters, xxhash64({feature_col} ^ {n}L), 0L) AS {feature_col}{n}"
            for n in range(n_hashes)
            for offset, feature_col in enumerate("abc")
        ),
    ).selectExpr(
        # A bitwise full adder counts the set bits of three features at once, so only a third as many rows are summed.
        "line",
        "n_words",
        "voters",
        *(f"a{n} ^ b{n} ^ c{n} AS ones{n}" for n in range(n_hashes)),
        *(f"a{n} & b{n} | (a{n} | b{n}) & c{n} AS twos{n}" for n in range(n_hashes)),
    )

    def extract_lane_bits(value: str, bit: int) -> str:
        return f"shiftright({value}, {bit}) & {_LANE_ONES}"

    def count_set_bits(n: int, bit: int) -> str:
        return f"sum({extract_lane_bits(f'ones{n}', bit)} | shiftleft({extract_lane_bits(f'twos{n}', bit)}, 1))"

    # `handicap` is a bias that makes a lane reach 2 ** 14 if and only if more than half of the features set its bit.
    bit_counts = partial_counts.groupBy("line", "n_words").agg(
        expr(
            f"coalesce(({2**14 - 1} - max(voters) div 2) * {_LANE_ONES}, 0L) AS handicap"
        ),
        *(
            expr(f"coalesce({count_set_bits(n, bit)}, 0L) AS votes{n}_{bit}")
            for n in range(n_hashes)
            for bit in _LANE_BIT_POSITIONS
        ),
    )
    majority_exprs = [
        " | ".join(
            f"shiftleft({extract_lane_bits(f'votes{n}_{bit} + handicap', 14)}, {bit})"
            for bit in _LANE_BIT_POSITIONS
        )
        + f" AS bits{n}"
        for n in range(n_hashes)
    ]
    # Codegen gives a generator over non-nullable values its own method, small enough for the JVM to JIT-compile.
    fingerprints = bit_counts.selectExpr(
        f"inline(array(struct(line, n_words, {', '.join(majority_exprs)})))"
    )
    block_exprs = [
        f"shiftrightunsigned(shiftleft(bits{start // 64}, {start % 64}), {64 - block_bits})"
        for start in range(0, blocks * block_bits, block_bits)
    ]
    return fingerprints.selectExpr(
        "line", "n_words", f"array({', '.join(block_exprs)}) AS blocks"
    )


def _materialize_normalized_lines(docs: DataFrame, ngram_length: int) -> NumberedLines:
    """Materialize ``normalize_lines`` with ``n_words``, repartitioning to even out the number of words per byte."""
    n_partitions = runtime.task_count(docs.sparkSession)
    repartitioned = docs.select("doc_id", "text").repartition(
        n_partitions, *corpus.doc_key_columns()
    )
    n_words = expr(
        "if(words = '', 0, octet_length(words) - octet_length(replace(words, ' ')) + 1)"
    )
    return word_runs.materialize_lines(
        normalize_lines(repartitioned).withColumn("n_words", n_words), ngram_length
    )


def _cluster_similar_lines(
    candidates: NumberedLines, similarity: float, blocks: int, block_bits: int
) -> DataFrame:
    """Return the connected components of the line similarity graph.

    In rarest-first order, only edited n-grams precede the first n-gram that two similar lines share, so that n-gram
    puts both in the same bucket. N-grams that occur only once would sort first, so they count as edited.
    """
    with word_runs.limit_task_size(candidates):
        rarest_ngrams = word_runs.find_rarest_ngrams(
            candidates, _min_shared_ngrams(candidates.length, similarity)
        )
        pair_may_match = _may_be_similar(
            F.min("n_words"), F.max("n_words"), F.min("remaining"), similarity
        )
        ngram_buckets = _materialize_shared_buckets(
            rarest_ngrams.withColumnRenamed("run", "bucket"),
            (count("*") > 2) | pair_may_match,
        )
    bucketed_lines = join_many_to_one(
        candidates.rows, ngram_buckets.select("line").distinct(), "line", "left_semi"
    )
    bucketed_lines = materialize(
        bucketed_lines.select(
            "line", "words", _encode_words_as_chars("words").alias("spelling")
        )
    )
    spellings = bucketed_lines.drop("words")
    simhash_buckets = compute_simhash_blocks(
        bucketed_lines, blocks, block_bits
    ).selectExpr("line", "n_words", "posexplode(blocks)")
    simhash_buckets = simhash_buckets.selectExpr(
        "xxhash64(pos, col) AS bucket", "line", "n_words", "line AS previous"
    )
    simhash_buckets = _materialize_shared_buckets(simhash_buckets, lit(True))
    release(candidates.table)
    members = simhash_buckets.union(ngram_buckets.select(simhash_buckets.columns))
    components = connected_components(
        _find_neighbor_edges(members, spellings, similarity)
    )

    multi_pair_buckets = attach(
        ngram_buckets.filter("size > 2"),
        components.withColumnRenamed("node", "line"),
        "line",
    )
    multi_pair_buckets = materialize(
        multi_pair_buckets.withColumn("component", coalesce("component", "line"))
    )
    pairs = _find_cross_component_pairs(multi_pair_buckets, bucketed_lines, similarity)
    components = merge_components(components, _verified(pairs, spellings, similarity))
    release(ngram_buckets, simhash_buckets, bucketed_lines, multi_pair_buckets)
    return components


def _materialize_shared_buckets(entries: DataFrame, bucket_filter: Column) -> DataFrame:
    """Materialize the ``entries`` of buckets that pass ``bucket_filter``, adding the bucket ``size``.

    Buckets whose entries all come from the same ``previous`` bucket are dropped.
    """
    entries = materialize(entries)
    keep_bucket = expr("min(previous) < max(previous)") & bucket_filter
    buckets = entries.groupBy("bucket").agg(
        expr("count(*) AS size"), keep_bucket.alias("new")
    )
    members = materialize(
        attach(entries, buckets.filter("new").drop("new"), "bucket", "inner")
    )
    release(entries)
    return members


def _find_candidate_lines(
    lines: NumberedLines, exact_duplicates: DataFrame, similarity: float
) -> NumberedLines:
    """Return ``line``, ``words`` and ``n_words`` for the distinct lines that could have a near duplicate."""
    # A line too short to allow even one inserted word can only match exact duplicates, so it needs no edges.
    eligible_lines = lines.rows.filter(
        _max_edit_distance(col("n_words") + 1, similarity) > 0
    )
    lines_with_words = eligible_lines.filter("n_words > 0").select(
        "number", "line", "words", "n_words", "sample"
    )
    distinct_lines = join_many_to_one(
        lines_with_words, exact_duplicates, "line"
    ).filter("original IS NULL OR original = number")
    with word_runs.limit_task_size(lines):
        candidate_ids = materialize(
            word_runs.filter_by_repeated_ngrams(
                lines, distinct_lines, _min_shared_ngrams(lines.length, similarity)
            )
        )
    candidates = join_many_to_one(
        lines_with_words.drop("sample"), candidate_ids, "number", "left_semi"
    )
    candidates = word_runs.materialize_lines(
        candidates, _choose_ngram_length(_BUCKET_RUN, similarity)
    )
    release(candidate_ids)
    return candidates


def _choose_ngram_length(ngram_length: int, similarity: float) -> int:
    """Reduce ``ngram_length`` until the allowed edits cannot change every n-gram of a line.

    Each edit changes at most ``ngram_length`` n-grams.
    """
    while ngram_length * (1 - similarity) > 1:
        ngram_length -= 1
    return ngram_length


def _min_shared_ngrams(ngram_length: int, similarity: float) -> Column:
    """Return the minimum number of n-grams that a line must share with any similar line.

    The bound is derived for the longer line of a pair and also holds for the shorter one.
    """
    n_words = col("n_words")
    return greatest(
        n_words
        + (ngram_length - 1)
        - _max_edit_distance(n_words * ngram_length, similarity),
        lit(1),
    )


def _may_be_similar(
    min_words: Column, max_words: Column, remaining_ngrams: Column, similarity: float
) -> Column:
    """Check whether two lines could match, given their lengths and the n-grams left at their first shared bucket."""
    ngram_length = _choose_ngram_length(_BUCKET_RUN, similarity)
    max_edits = _max_edit_distance(max_words, similarity)
    return (max_words - min_words <= max_edits) & (
        remaining_ngrams >= max_words + (ngram_length - 1) - max_edits * ngram_length
    )


def _find_neighbor_edges(
    members: DataFrame, spellings: DataFrame, similarity: float
) -> DataFrame:
    """Find edges by comparing lines adjacent in length within each bucket slice, and the slices' first lines.

    Each line is linked to the head of its chain of similar neighbors, since star graphs converge faster than chains.
    """
    n_slices = ceil(col("size") / max(2, runtime.rows_per_task(members.sparkSession)))
    sliced = members.withColumns(
        {"slice": pmod("line", n_slices), "a": struct("n_words", "line")}
    )
    slice_heads = (
        sliced.filter(n_slices > 1)
        .groupBy("bucket", "slice")
        .agg(F.min("a"))
        .withColumn("slice", lit(-1))
    )
    length_window = Window.partitionBy("bucket", "slice").orderBy("a.n_words", "a.line")
    neighbor_pairs = (
        sliced.select("bucket", "slice", "a")
        .union(slice_heads)
        .withColumn("b", F.lag("a").over(length_window))
    )
    similar_pairs = _verified(neighbor_pairs, spellings, similarity).toDF("low", "high")
    labeled_pairs = neighbor_pairs.join(
        similar_pairs,
        expr("least(a.line, b.line) = low AND greatest(a.line, b.line) = high"),
        "left",
    )
    chain_head = last(expr("if(low IS NULL, a.line, NULL)"), ignorenulls=True).over(
        length_window
    )
    return labeled_pairs.select("a.line", chain_head).toDF("a", "b")


def _find_cross_component_pairs(
    members: DataFrame, lines: DataFrame, similarity: float
) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different components.

    Pairs within the bucket's largest component (``main``) or its most common previous bucket (``usual``) are skipped.
    """
    labels = members.selectExpr("bucket", "posexplode(array(component, previous))")
    bucket_stats = (
        labels.groupBy(labels.columns)
        .count()
        .groupBy("bucket")
        .agg(
            expr("max_by(col, if(pos = 0, count, 0)) AS main"),
            expr("max_by(col, if(pos = 1, count, 0)) AS usual"),
            expr("count_if(pos = 0) AS components"),
        )
    )
    multi_component_buckets = join_many_to_one(
        members, bucket_stats.filter("components > 1"), "bucket", "inner"
    )
    large_bucket_lines = join_many_to_one(
        lines,
        multi_component_buckets.filter(f"size > {_SMALL_BUCKET_SIZE}")
        .select("line")
        .distinct(),
        "line",
        "left_semi",
    )
    # Storing the bitmaps as non-nullable longs keeps the generated join loop small enough for the JVM to JIT-compile.
    bitmap_exprs = (
        f"if(size > {_SMALL_BUCKET_SIZE}, coalesce(bits{part}, 0L), 0L) AS bits{part}"
        for part in _BITMAP_PARTS
    )
    member_struct = (
        f"struct(n_words, line, previous, remaining, {', '.join(bitmap_exprs)}) AS a"
    )
    all_members = join_many_to_one(
        multi_component_buckets, _build_word_bitmaps(large_bucket_lines), "line"
    ).selectExpr(
        "bucket",
        member_struct,
        "component",
        "component = main AS in_main",
        "previous = usual AS usual",
    )
    non_main_members = all_members.filter("NOT in_main").selectExpr(
        "bucket",
        "a AS b",
        "component AS other",
        "explode(if(usual, array(false), array(false, true))) AS usual",
    )
    min_words = least("a.n_words", "b.n_words")
    max_words = greatest("a.n_words", "b.n_words")
    max_edits = _max_edit_distance(max_words, similarity)

    def max_shared_words(side: str, other_side: str) -> Column:
        missing_words_expr = " + ".join(
            f"bit_count({side}.bits{part} & ~{other_side}.bits{part})"
            for part in _BITMAP_PARTS
        )
        return expr(f"{side}.n_words - ({missing_words_expr})")

    return (
        spread_join(all_members, non_main_members, ["bucket", "usual"])
        .filter("(in_main OR component < other) AND a.previous != b.previous")
        .filter(
            _may_be_similar(
                min_words, max_words, least("a.remaining", "b.remaining"), similarity
            )
        )
        .filter(
            least(max_shared_words("a", "b"), max_shared_words("b", "a"))
            >= max_words - max_edits
        )
        .select("a", "b")
    )


def _build_word_bitmaps(lines: DataFrame) -> DataFrame:
    """Build a bitmap per ``line``, split into ``bits<n>`` columns, with a bit for each word and its first few repeats.

    Each bit missing from another line's bitmap represents a word that no alignment of the two lines can match.
    """
    words = lines.selectExpr("line", "sort_array(split(words, ' ')) AS words")
    # Exploding the array directly would add a size filter, which Spark pushes below joins along with the sort.
    words = words.selectExpr("*", "explode(sequence(0, size(words) - 1)) AS pos")
    repeat_flags = ", ".join(
        f"words[pos] <=> get(words, pos - {lag})" for lag in range(1, 5)
    )
    part_expr = f"pmod(shiftright(token, 6), {len(_BITMAP_PARTS)})"
    bit_expr = "shiftleft(1L, int(token & 63))"
    bitmap_aggs = (
        expr(f"bit_or(if({part_expr} = {part}, {bit_expr}, 0L)) AS bits{part}")
        for part in _BITMAP_PARTS
    )
    tokens = words.selectExpr("line", f"xxhash64(words[pos], {repeat_flags}) AS token")
    return tokens.groupBy("line").agg(*bitmap_aggs)


def _max_edit_distance(words: Column, similarity: float) -> Column:
    return floor(words * (1 - similarity) + 1e-9).cast("int")


def _encode_words_as_chars(words: str) -> Column:
    """Hash each word to one character, so that edit distance between encoded lines is measured in words."""
    hex_codes = transform(
        split(words, " "),
        lambda word: F.hex(pmod(xxhash64(word), _LETTERS) + _FIRST_LETTER),
    )
    return decode(unhex(array_join(hex_codes, "")), "UTF-16BE")


def _verified(pairs: DataFrame, spellings: DataFrame, similarity: float) -> DataFrame:
    """Return edges ``(a, b)`` for the ``pairs`` of ``(n_words, line)`` structs within the maximum edit distance."""
    max_words = greatest("a.n_words", "b.n_words")
    candidates = pairs.filter(
        F.abs(col("a.n_words") - col("b.n_words"))
        <= _max_edit_distance(max_words, similarity)
    )
    candidates = candidates.select(
        least("a.line", "b.line").alias("a"),
        greatest("a.line", "b.line").alias("b"),
        max_words.alias("longer"),
    ).distinct()
    encoded_pairs = attach(
        candidates, spellings.toDF("a", "a_text"), "a", "inner"
    ).join(spellings.toDF("b", "b_text"), "b")
    max_edits = _max_edit_distance(col("longer"), similarity)

    def matches_in_chunks(words: Column) -> Column:
        def subtract_chunk_edits(budget: Column, start: Column) -> Column:
            a_chunk, b_chunk = (
                substring(text, start, words) for text in ("a_text", "b_text")
            )
            edits = call_function("levenshtein", a_chunk, b_chunk, budget)
            new_budget = corpus.bind_once(
                edits,
                lambda distance: when(distance < 0, distance).otherwise(
                    budget - distance
                ),
            )
            return when((budget < 0) | (a_chunk == b_chunk), budget).otherwise(
                new_budget
            )

        return (
            aggregate(
                sequence(lit(1), col("longer"), words), max_edits, subtract_chunk_edits
            )
            >= 0
        )

    # Small chunks are much cheaper to compare and are enough to accept most near duplicates.
    is_chunked_match = matches_in_chunks(
        expr("int(2 * sqrt(longer))")
    ) | matches_in_chunks(lit(ALIGNMENT_CHUNK_WORDS))
    is_full_match = (
        call_function("levenshtein", col("a_text"), col("b_text"), max_edits) >= 0
    )
    return encoded_pairs.filter(
        is_chunked_match | ((col("longer") > ALIGNMENT_CHUNK_WORDS) & is_full_match)
    ).select("a", "b")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_numbers = array_except(
            sequence(lit(0), array_size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    return corpus.bind_once(split(text, "\n"), join_remaining_lines)
