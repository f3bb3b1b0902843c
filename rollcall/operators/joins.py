"""Join helpers that handle large inputs and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

# At the row widths joined here (a few keys, a name or a date) this is tens of megabytes.
BROADCAST_ROW_LIMIT = 500_000

# Bloom filter limits: the maximum number of blocks (four 64-bit lanes each) and useful key count.
FILTER_BLOCKS = BROADCAST_ROW_LIMIT
BLOOM_FILTER_CAPACITY = 64 * FILTER_BLOCKS

_KEY_HASH_COLUMN = "_key_hash"
_BLOOM_FILTER_LANES = 4


def broadcast_if_small(
    rows: DataFrame, row_count_bound: int | None = None
) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit; otherwise the join shuffles.

    Spark would detect a small side by itself, but only after shuffling the large one. This triggers
    a count, so ``rows`` should be materialised unless the caller provides an upper bound.
    """
    row_count = rows.count() if row_count_bound is None else row_count_bound
    return broadcast(rows) if row_count <= BROADCAST_ROW_LIMIT else rows


def join_skewed(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to a table with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. Neither holds next to an
    aggregation on the same keys. Adding a hash of the keys to the join forces separate shuffles,
    and provides a numeric sort key that is cheaper to compare than the original keys.
    """
    key_hash = xxhash64(*keys)
    hashed_rows = rows.withColumn(_KEY_HASH_COLUMN, key_hash)
    hashed_table = table.withColumn(_KEY_HASH_COLUMN, key_hash)
    return hashed_rows.join(hashed_table, [_KEY_HASH_COLUMN, *keys], how).drop(
        _KEY_HASH_COLUMN
    )


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys may be in ``build_side``, without shuffling ``rows``.

    Builds a split-block Bloom filter in which each key sets one bit in every lane of its block.
    The filter is broadcast, and its size is bounded regardless of key count or length. The false
    positive rate is 1 in 40 at half of ``BLOOM_FILTER_CAPACITY``, and negligible for a few keys.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    block_index = (
        f"pmod(shiftright({key_hash}, {6 * _BLOOM_FILTER_LANES}), {FILTER_BLOCKS})"
    )
    lane_masks = {
        f"_lane_{lane}": f"shiftleft(1L, int(shiftright({key_hash}, {6 * lane}) & 63))"
        for lane in range(_BLOOM_FILTER_LANES)
    }
    lane_aggs = (expr(f"bit_or({mask}) as {lane}") for lane, mask in lane_masks.items())
    blocks = build_side.groupBy(expr(f"{block_index} as _block")).agg(*lane_aggs)
    join_conditions = [
        f"_block = {block_index}",
        *(f"{lane} & {mask} <> 0" for lane, mask in lane_masks.items()),
    ]
    return rows.join(
        broadcast(blocks), expr(" and ".join(join_conditions)), "left_semi"
    )
