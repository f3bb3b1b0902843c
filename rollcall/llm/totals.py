"""Look up corpus-wide frequencies for the words or phrases in each document.

Joining one row per word to a counts table would shuffle many times the corpus size and skew on
common words. Instead, documents are hash-partitioned into *blocks* of a few megabytes. Each block
pre-aggregates its counts and sends them as packed requests to the *buckets* that own the keys. A
bucket sums them and responds to each block with the totals in request order. Even a hot key is
sent only once per block, and no counts table is broadcast or collected.

With very many blocks, a packed row would shrink to a single key, and the hottest key's bucket would
receive a request from every block. So above ``MAX_FAN_OUT`` blocks, a bucket serves only a group of
them and forwards its partial sums to another *layer* of buckets. Two layers are enough for 256 TB.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from math import ceil
from typing import Protocol, TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rollcall.files.scratch import new_scratch_path
from rollcall.llm.arrays import (
    CHUNK_BYTES,
    sizes_to_offsets,
    factorize_keys,
    decode_varints,
    flatten_bytes,
    mark_run_starts,
    split_bytes,
    encode_varints,
)
from rollcall.llm.corpus import frugal, stage_and_clean_shuffle, estimate_text_bytes

# Maximum number of rows that a block or bucket sends or receives in one step.
MAX_FAN_OUT = 8192

# Minimum block size when splitting a small corpus to give every task some work.
_MIN_BLOCK_BYTES = 256 << 10
_STORED_BLOCKS_PER_CORE = 4
# Balances per-step task startup cost against memory: a task holds all its blocks while sorting.
_STORED_BLOCKS_PER_TASK = 8

_REQUEST_SCHEMA = "asker bigint, bucket bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker bigint, bucket bigint, totals binary"


class KeyCounts(Protocol):
    """A block's uniformly distributed uint64 keys, which may repeat, and their counts."""

    keys: np.ndarray
    counts: np.ndarray


Block = TypeVar("Block", bound=KeyCounts)


def with_corpus_totals(
    docs: DataFrame,
    count_fn: Callable[[pa.Table], Block],
    finalize_fn: Callable[[Block, np.ndarray], pa.Table],
    schema: StructType | str,
    block_bytes: int = CHUNK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Apply ``finalize_fn`` to each block and its keys' corpus-wide totals, and stage the result.

    ``docs`` has ``doc_id`` and ``text``; rows with equal ids share a block. ``count_fn`` is called
    twice on a block's rows, in any order, and must return the same set of keys both times.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, layer = _assign_blocks(docs, block_bytes, max_fan_out, n_partitions)

    def build_requests(rows: pa.Table) -> pa.Table:
        block = count_fn(rows)
        return layer.questions(rows["block"][0].as_py(), block.keys, block.counts)

    def finalize_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = count_fn(rows)
        return finalize_fn(
            block, _unpack_totals(responses)[factorize_keys(block.keys)[1]]
        )

    responses = _aggregate_requests(
        blocks.groupBy("block").applyInArrow(build_requests, _REQUEST_SCHEMA),
        layer.following,
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("asker"))
    return stage_and_clean_shuffle(cogrouped.applyInArrow(finalize_block, schema))


@dataclass(frozen=True)
class StoredBlocks:
    """Persisted blocks for multi-step aggregation, where each step can use earlier totals.

    Blocks and responses share one table bucketed by block, so a step shuffles only its own requests
    and responses. Callbacks receive a block's stored row and one array per completed step, holding
    the totals of the distinct keys that the block requested, in key order.
    """

    spark: SparkSession
    table: str
    n_tasks: int
    layer: "_Layer"
    n_steps: int = 0

    @classmethod
    @contextmanager
    def of(
        cls,
        docs: DataFrame,
        pack_fn: Callable[[pa.Table], pa.Table],
        schema: str,
        block_bytes: int = CHUNK_BYTES,
        max_fan_out: int = MAX_FAN_OUT,
    ) -> Iterator["StoredBlocks"]:
        """Pack each block into one row with ``pack_fn`` and store it in a table dropped on exit."""
        spark = docs.sparkSession
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        blocks, layer = _assign_blocks(
            docs, block_bytes, max_fan_out, _STORED_BLOCKS_PER_CORE * n_cores
        )
        n_blocks = layer.n_groups
        max_tasks = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        n_tasks = min(
            max(n_blocks // _STORED_BLOCKS_PER_TASK, n_cores), n_blocks, max_tasks
        )
        stored = cls(spark, f"blocks_{uuid4().hex}", n_tasks, layer)

        def pack_block(rows: pa.Table) -> pa.Table:
            return pack_fn(rows).append_column("block", rows["block"][:1])

        grouped = blocks.repartition(n_tasks, "block").groupBy("block")
        rows = grouped.applyInArrow(pack_block, f"{schema}, block bigint")
        rows = rows.selectExpr("*", "-1 as step", "binary(null) as totals")
        try:
            stored._append(rows, path=new_scratch_path(spark, "blocks").uri)
            yield stored
        finally:
            spark.sql(f"drop table if exists {stored.table}")

    def with_totals(
        self,
        count_fn: Callable[[pa.Table, list[np.ndarray]], tuple[np.ndarray, np.ndarray]],
        settle: Callable[[np.ndarray], np.ndarray] | None = None,
        elect: bool = False,
    ) -> "StoredBlocks":
        """Run one more step, summing by key the counts that ``count_fn`` returns for each block.

        With ``settle``, counts may be floats, and it converts their sums to integer totals.
        With ``elect``, totals are doubled and the low bit is set for exactly one requester per key.
        """
        layer = replace(self.layer, settle=settle, elect=elect)

        def build_requests(row: pa.Table, totals: list[np.ndarray]) -> pa.Table:
            return layer.questions(row["block"][0].as_py(), *count_fn(row, totals))

        responses = _aggregate_requests(
            self.map(build_requests, _REQUEST_SCHEMA), layer.following
        )
        partitioned = responses.withColumnRenamed("asker", "block").repartition(
            self.n_tasks, "block"
        )
        concatenated_totals = expr(
            "listagg(totals) within group (order by bucket) as totals"
        )
        rows = partitioned.groupBy("block").agg(
            concatenated_totals, lit(self.n_steps).alias("step")
        )
        empty_df = self.spark.table(self.table).limit(0)
        self._append(empty_df.unionByName(rows, allowMissingColumns=True))
        return replace(self, n_steps=self.n_steps + 1)

    def map(
        self, map_fn: Callable[[pa.Table, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``map_fn`` to each block and its totals."""
        n_steps = self.n_steps

        def process_block(rows: pa.Table) -> pa.Table:
            steps = rows["step"].to_pylist()
            totals_by_step = dict(zip(steps, rows["totals"].to_pylist()))
            packed = (
                np.frombuffer(totals_by_step.get(step, b""), np.uint8)
                for step in range(n_steps)
            )
            return map_fn(
                rows.slice(steps.index(-1), 1),
                [decode_varints(totals) for totals in packed],
            )

        return (
            self.spark.table(self.table)
            .groupBy("block")
            .applyInArrow(process_block, schema)
        )

    def _append(self, df: DataFrame, **options: str) -> None:
        writer = df.write.bucketBy(self.n_tasks, "block")
        with frugal(self.spark):
            writer.saveAsTable(
                self.table, "parquet", "append", compression="zstd", **options
            )


def _assign_blocks(
    docs: DataFrame, block_bytes: int, max_fan_out: int, target_blocks: int
) -> tuple[DataFrame, "_Layer"]:
    """Return the rows with a ``block`` id column, and the layer that the blocks form."""
    if max_fan_out < 2:
        raise ValueError("a bucket must be allowed to hear from at least two blocks")
    text_bytes = estimate_text_bytes(docs)
    n_blocks = max(
        1,
        ceil(text_bytes / block_bytes),
        min(target_blocks, text_bytes // _MIN_BLOCK_BYTES),
    )
    blocks = docs.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)))
    return blocks, _Layer(n_blocks, 1, max_fan_out)


@dataclass(frozen=True)
class _Layer:
    """An aggregation level with one bucket per block group and key range, numbered by group.

    The blocks themselves are the first layer, with one range. The last layer has one group. With
    ``settle``, counts are sent as floats, and the last layer applies it to the final sums.
    """

    n_groups: int
    n_ranges: int
    max_fan_out: int
    settle: Callable[[np.ndarray], np.ndarray] | None = None
    elect: bool = False

    @property
    def fan_out(self) -> int:
        """The factor by which the next layer merges groups and splits key ranges."""
        n_steps = 1
        while self.max_fan_out**n_steps < self.n_groups:
            n_steps += 1
        return min(ceil(self.n_groups ** (1 / n_steps)), self.max_fan_out)

    @property
    def following(self) -> "_Layer":
        n_groups = ceil(self.n_groups / self.fan_out)
        return replace(self, n_groups=n_groups, n_ranges=self.n_ranges * self.fan_out)

    def questions(
        self, requester_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build one request row for each bucket in the next layer that owns any of ``keys``."""
        is_aggregated = (keys[1:] > keys[:-1]).all()
        keys, sums = (keys, counts) if is_aggregated else _sum_by_key(keys, counts)[:2]
        group = requester_id // self.n_ranges // self.fan_out
        n_ranges = self.following.n_ranges
        range_ids = ((keys >> 32) * n_ranges >> 32).view(np.int64)
        range_starts = np.flatnonzero(mark_run_starts(range_ids))
        split_points = np.append(range_starts, len(keys))
        if self.settle:
            packed = sums.astype(np.float32)
            packed_split_points = 4 * split_points
        else:
            packed, packed_offsets = encode_varints(sums.astype(np.int64, copy=False))
            packed_split_points = packed_offsets[split_points]
        return pa.table(
            {
                "asker": np.full(len(range_starts), requester_id),
                "bucket": group * n_ranges + range_ids[range_starts],
                "keys": split_bytes(keys, 8 * split_points),
                "counts": split_bytes(packed, packed_split_points),
            }
        )

    def counts(self, requests: pa.Table) -> np.ndarray:
        """Decode the counts from all requests into one flat array."""
        packed, _ = flatten_bytes(requests["counts"])
        return packed.view(np.float32) if self.settle else decode_varints(packed)


def _aggregate_requests(requests_df: DataFrame, layer: _Layer) -> DataFrame:
    """Return one response per request, recursing into the next layer unless this is the last.

    Each bucket sorts its requests by requester so that task retries produce identical responses.
    """

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        requests = requests.sort_by("asker")
        _, sums, key_indices = _sum_by_key(
            _decode_keys(requests), layer.counts(requests)
        )
        totals = (layer.settle(sums) if layer.settle else sums).astype(np.int64)
        return _build_responses(
            requests,
            2 * totals + 1 if layer.elect else totals,
            key_indices,
            layer.elect,
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        return layer.questions(
            requests["bucket"][0].as_py(),
            _decode_keys(requests),
            layer.counts(requests),
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        requests = requests.sort_by("asker")
        return _build_responses(
            requests,
            _unpack_totals(responses),
            factorize_keys(_decode_keys(requests))[1],
            layer.elect,
        )

    buckets = requests_df.groupBy("bucket")
    if layer.n_groups == 1:
        return buckets.applyInArrow(aggregate_bucket, _RESPONSE_SCHEMA)
    responses = _aggregate_requests(
        buckets.applyInArrow(forward_requests, _REQUEST_SCHEMA), layer.following
    )
    return buckets.cogroup(responses.groupBy("asker")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their summed counts, and each input key's index in them."""
    distinct_keys, key_indices = factorize_keys(keys)
    return distinct_keys, np.bincount(key_indices, counts), key_indices


def _decode_keys(requests: pa.Table) -> np.ndarray:
    return flatten_bytes(requests["keys"])[0].view(np.uint64)


def _build_responses(
    requests: pa.Table, totals: np.ndarray, key_indices: np.ndarray, elect: bool
) -> pa.Table:
    """Pack the totals of the requested keys into one response row per request.

    With ``elect``, the low bit of a key's total is cleared for all but its last requester.
    """
    response_totals = totals.take(key_indices)
    if elect:
        last_occurrences = np.zeros(len(totals), np.int64)
        np.maximum.at(last_occurrences, key_indices, np.arange(len(key_indices)))
        response_totals &= ~1
        response_totals[last_occurrences] = totals
    packed, packed_offsets = encode_varints(response_totals)
    key_offsets = sizes_to_offsets(pc.binary_length(requests["keys"]).to_numpy() // 8)
    responses = split_bytes(packed, packed_offsets[key_offsets])
    return requests.select(["asker", "bucket"]).append_column("totals", responses)


def _unpack_totals(responses: pa.Table) -> np.ndarray:
    """Decode the totals of one requester's distinct keys, in key order."""
    return decode_varints(flatten_bytes(responses.sort_by("bucket")["totals"])[0])
