"""Similarity self-join: find all text pairs within edit distance 2 without a cross join.

Each text is split into segments. Two edits affect at most two segments, so the rest appear
unchanged, at nearly the same offsets, in any similar text. Omitting each pair of segments in turn
yields a *signature*, and only texts that share a signature are compared. This generalises the
filter of Li et al., "Pass-Join" (2011).

Fewer segments produce fewer but less selective signatures. The search therefore starts with a low
segment count and splits texts in oversized signature buckets more finely. No matches are missed.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame

from rollcall.files.scratch import stage

MAX_EDITS = 2
SEGMENT_COUNTS = (3, 6, 16)
LARGE_BUCKET_THRESHOLD = 32

# Possible offsets of the substring between the two edits, keyed by the texts' length difference.
_SHIFTS_BY_LENGTH_DIFF = {0: (0, -1, 1), 1: (0, 1), 2: (1,)}


def find_similar_text_pairs(
    texts: DataFrame, max_bucket_size: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Find pairs of distinct texts in the same block with an edit distance of at most 2.

    ``texts`` must contain distinct ``block, text`` rows. Returns one row per pair, with
    ``block, text_a, text_b`` and the ``distance`` in code points. Signature buckets with more than
    ``max_bucket_size`` texts are deferred to the next segment count.
    """
    pair_dfs = []
    for num_segments in SEGMENT_COUNTS:
        index_df = _generate_signatures(texts, num_segments, {0: (0,)})
        probe_df = _generate_signatures(texts, num_segments, _SHIFTS_BY_LENGTH_DIFF)
        if num_segments == SEGMENT_COUNTS[-1]:
            pair_dfs.append(_compute_edit_distances(index_df, probe_df))
            break
        large_buckets = stage(
            index_df.groupBy("signature").count().filter(f"count > {max_bucket_size}")
        )
        pair_dfs.append(
            _compute_edit_distances(
                index_df.join(large_buckets, "signature", "left_anti"), probe_df
            )
        )
        if large_buckets.isEmpty():
            break
        texts = stage(
            probe_df.join(large_buckets, "signature", "left_semi")
            .drop("signature")
            .distinct()
        )
    return reduce(DataFrame.unionByName, pair_dfs).distinct()


def _generate_signatures(
    texts: DataFrame, num_segments: int, shifts: dict[int, tuple[int, ...]]
) -> DataFrame:
    """Generate signatures to match texts that are shorter by each length difference in ``shifts``."""
    variants = ", ".join(
        f"({first}, {second}, {length_diff}, {shift})"
        for first, second in combinations(range(num_segments), 2)
        for length_diff, offsets in shifts.items()
        # Adjacent segments have no text between them, so every shift gives the same signature.
        for shift in (offsets if second > first + 1 else offsets[:1])
    )
    target_length = "(length(text) - growth)"

    def segment_start(segment_index: str) -> str:
        return f"int(({segment_index}) * {target_length} div {num_segments})"

    prefix = f"left(text, {segment_start('first')})"
    middle = f"substr(text, {segment_start('first + 1')} + shift + 1, {segment_start('second')} - {segment_start('first + 1')})"
    suffix = f"substr(text, {segment_start('second + 1')} + growth + 1)"
    signature = (
        f"xxhash64(block, {target_length}, first, second, {prefix}, {middle}, {suffix})"
    )
    exploded = texts.selectExpr(
        "*", f"inline(array({variants})) as (first, second, growth, shift)"
    )
    return exploded.selectExpr(f"{signature} as signature", "block", "text")


def _compute_edit_distances(index_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    candidates = probe_df.join(
        index_df.withColumnRenamed("text", "other"), ["signature", "block"]
    )
    distances = candidates.filter("text <> other").selectExpr(
        "block",
        "least(text, other) as text_a",
        "greatest(text, other) as text_b",
        f"levenshtein(text, other, {MAX_EDITS}) as distance",
    )
    return distances.filter("distance > 0")
