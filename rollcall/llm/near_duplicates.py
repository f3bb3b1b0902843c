"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

A shingle that occurs ``tf`` times in a text, and in ``df`` of the ``n`` distinct texts, has weight
``tf * (1 + log(n / df) / log(n))``. Boilerplate therefore weighs half as much as unique content.
The discount is capped there so that a large cluster of copies does not zero out its own content.

1. Deduplicate exact copies by digest.
2. Compute document frequencies over all distinct texts. A text's *private* shingles, which occur
   in no other text, are merged into one element with their total weight; similarities are
   unaffected. Prune texts whose private weight alone keeps them below the threshold.
3. Sketch the remaining texts with improved consistent weighted sampling, then apply LSH banding.
4. Verify pairs that share a band by exact weighted Jaccard similarity, unless they are already in
   the same cluster or are pruned by the prefix filter or the bitmap filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.files.scratch import stage
from rollcall.llm.arrays import CHUNK_BYTES, offsets_to_segment_ids, mark_run_starts
from rollcall.llm.corpus import stage_and_clean_shuffle, text_or_empty
from rollcall.llm.totals import with_corpus_totals
from rollcall.llm.weighted_sets import (
    compute_band_keys,
    compute_intersection_weight,
    build_parity_bitmap,
)
from rollcall.llm.words import NOT_ALPHANUMERIC, split_words
from rollcall.operators.graphs import EDGES_PER_CHUNK, connected_components
from rollcall.operators.joins import broadcast_if_small, join_skewed
from rollcall.operators.ordering import first_per_key

# Weights are single precision, so a similarity exactly at the threshold needs this tolerance.
_ROUNDING_TOLERANCE = 1e-6
# Texts in the same weight bin (``grade``) differ in total weight by less than this factor.
_WEIGHT_QUANTIZATION_BASE = 1.01
# Bitmap size in 64-bit words; enough to distinguish texts of up to a few thousand shingles.
_BITMAP_WORDS = 16

_VECTOR_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "total": pa.float64(),
        "private": pa.float64(),
        "keys": pa.binary(),
        "weights": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "reach": pa.list_(pa.float64()),
        "bands": pa.list_(pa.int64()),
        "bitmap": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** bands``:
    with the defaults, 1 in 20,000 at the threshold and 1 in 5 billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and return ``doc_id, class_id, kept``.

    Clusters are the connected components of the similarity graph. ``class_id`` is the smallest id
    in the cluster, and ``kept`` marks that document. Text is lowercased and split into words on
    non-alphanumeric ASCII characters. A text shorter than the shingle size is a single shingle.
    Null is treated as empty text, and a text without words matches only its exact copies. Rows with
    the same id are one document, using the text with the greatest digest; rows with a null id are
    dropped. Texts are never truncated, and empty input returns no rows. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty(), _hash_text().alias("digest")
    )
    texts = texts.where("doc_id is not null")
    digests = stage(texts.groupBy("doc_id").agg(F.max("digest").alias("digest")))
    canonical_docs = stage(
        digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    vectors = with_corpus_totals(
        texts.unionByName(canonical_docs, allowMissingColumns=True),
        partial(_Shingles.of_originals, width=similarity.shingle_words),
        partial(_sketch_block, n_texts=canonical_docs.count(), similarity=similarity),
        from_arrow_schema(_VECTOR_SCHEMA),
        block_bytes,
    )
    clusters = _cluster_similar_texts(
        vectors, similarity.threshold - _ROUNDING_TOLERANCE
    )
    digest_clusters = canonical_docs.join(clusters, "doc_id", "left").select(
        "digest", coalesce("class_id", "doc_id").alias("class_id")
    )
    members = join_skewed(digests, digest_clusters, ["digest"])
    return members.selectExpr("doc_id", "class_id", "doc_id = class_id as kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one full row per cluster: the one that ``cluster_near_duplicates`` marks ``kept``."""
    kept_ids = cluster_near_duplicates(docs, similarity).where("kept").select("doc_id")
    rows = docs.select("doc_id", _hash_text().alias("digest"), struct("*").alias("row"))
    rows = rows.join(kept_ids, "doc_id", "left_semi")
    return first_per_key(rows, ["doc_id"], [desc("digest")]).select("row.*")


def _hash_text() -> Column:
    return unhex(sha2(text_or_empty(), 256))


@dataclass(frozen=True)
class _Shingles:
    """Sorted distinct shingles and their term frequencies for each text in a block."""

    doc_ids: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray
    frequencies: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.ones(len(self.keys))

    @classmethod
    def of_originals(cls, rows: pa.Table, width: int) -> "_Shingles":
        """Shingle the canonical documents, identified by null-text marker rows to avoid a join."""
        row_keys = list(zip(rows["doc_id"].to_pylist(), rows["digest"].to_pylist()))
        has_text = rows["text"].is_valid().to_numpy()
        index_by_key = {row_keys[i]: i for i in np.flatnonzero(has_text)}
        canonical_indices = [
            index_by_key[row_keys[i]] for i in np.flatnonzero(~has_text)
        ]
        rows = rows.take(pa.array(canonical_indices, pa.int64()))
        keys, offsets = split_words(
            pc.utf8_lower(rows["text"]), NOT_ALPHANUMERIC
        ).shingles(width)
        for start, end in pairwise(offsets.tolist()):
            keys[start:end].sort()
        run_starts = np.flatnonzero(
            mark_run_starts(keys) | mark_run_starts(offsets_to_segment_ids(offsets))
        )
        frequencies = np.diff(run_starts, append=len(keys))
        doc_ids = rows["doc_id"].to_numpy()
        return cls(
            doc_ids, np.searchsorted(run_starts, offsets), keys[run_starts], frequencies
        )


def _sketch_block(
    block: _Shingles, holders: np.ndarray, n_texts: int, similarity: SimilaritySettings
) -> pa.Table:
    """Compute shared shingles, band keys and prefixes for texts that can meet the threshold.

    ``holders`` is the document frequency of each shingle in the block.
    """
    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    idf = 2 - np.log(holders) / log(max(n_texts, 2))
    all_weights = (block.frequencies * idf).astype(np.float32)
    doc_indices = offsets_to_segment_ids(block.bounds)
    total_weights = np.bincount(doc_indices, all_weights, len(block.doc_ids))
    private_weights = np.bincount(
        doc_indices, all_weights * (holders == 1), len(block.doc_ids)
    )
    vectors = []
    for doc_index in np.flatnonzero(
        total_weights - private_weights > threshold * total_weights
    ):
        shingle_indices = np.arange(
            block.bounds[doc_index], block.bounds[doc_index + 1]
        )
        shared_indices = shingle_indices[holders[shingle_indices] > 1]
        keys = block.keys[shared_indices]
        weights = all_weights[shared_indices]
        rarest_first = np.argsort(holders[shared_indices], kind="stable")
        suffix_weights = np.cumsum(weights[rarest_first][::-1], dtype=float)[::-1]
        suffix_weights = suffix_weights[
            suffix_weights >= threshold * total_weights[doc_index]
        ]
        vector = {
            "doc_id": block.doc_ids[doc_index],
            "total": total_weights[doc_index],
            "private": private_weights[doc_index],
            "keys": keys.tobytes(),
            "weights": weights.tobytes(),
            "prefix": keys[rarest_first[: len(suffix_weights)]].view(np.int64),
            "reach": suffix_weights / threshold
            - (total_weights[doc_index] - suffix_weights),
            "bitmap": build_parity_bitmap(keys, _BITMAP_WORDS),
        }
        if private_weights[doc_index]:
            keys = np.append(keys, np.bitwise_xor.reduce(block.keys[shingle_indices]))
            weights = np.append(weights, private_weights[doc_index])
        vector["bands"] = compute_band_keys(
            keys, weights, similarity.bands, similarity.band_size
        )
        vectors.append(vector)
    return pa.Table.from_pylist(vectors, _VECTOR_SCHEMA)


def _cluster_similar_texts(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``doc_id, class_id`` for matched texts, covering all similar pairs that share a band.

    Each text is compared with the *pivot* of each of its LSH buckets, the member with the lowest
    fraction of private weight. This resolves a cluster of copies in a few comparisons per member.
    Members of buckets that still span several clusters fall back to an exact search.
    """
    members = vectors.selectExpr(
        "explode(bands) as bucket", "doc_id", "private / total as own"
    )
    pivots = members.groupBy("bucket").agg(
        expr("min(struct(own, doc_id)).doc_id as other")
    )
    clusters = _compute_clusters(
        _verified(join_skewed(members, pivots, ["bucket"]), vectors, threshold)
    )

    bucketed = _add_class_id(vectors, clusters).selectExpr(
        "*", "explode(bands) as bucket"
    )
    bucket_flags = bucketed.groupBy("bucket").agg(
        expr("min(class_id) < max(class_id) as is_mixed")
    )
    unresolved_ids = (
        join_skewed(members, bucket_flags.where("is_mixed"), ["bucket"])
        .select("doc_id")
        .distinct()
    )
    unresolved = vectors.join(
        broadcast_if_small(stage(unresolved_ids)), "doc_id", "left_semi"
    )
    edges = _verified(
        _find_prefix_candidates(_add_class_id(unresolved, clusters), threshold),
        vectors,
        threshold,
    )
    if not edges.isEmpty():
        clusters = _compute_clusters(edges.union(clusters.drop("size")))
    return clusters.drop("size")


def _compute_clusters(edges: DataFrame) -> DataFrame:
    """Return the connected components of staged edges as ``doc_id, class_id, size``."""
    coalesced_edges = edges.coalesce(edges.count() // EDGES_PER_CHUNK + 1)
    clusters = connected_components(coalesced_edges).toDF("doc_id", "class_id")
    sizes = clusters.groupBy("class_id").agg(count("*").alias("size"))
    return stage(
        join_skewed(clusters, sizes, ["class_id"]).select("doc_id", "class_id", "size")
    )


def _add_class_id(vectors: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = vectors.join(broadcast_if_small(clusters), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id")).fillna(
        1, ["size"]
    )


def _find_prefix_candidates(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs ``doc_id, other``, a superset of the similar cross-cluster pairs.

    This is the positional prefix filter of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection" (2008). With shingles ordered rarest first, everything before the first
    common shingle of two texts is in their symmetric difference. For a similar pair, that shingle
    must be in the ``prefix`` of both, and neither total weight can exceed the other's upper bound
    (``reach``) at that position. To avoid a pair explosion, a shingle's largest cluster is excluded
    from the probe side, and the other clusters probe only the weight bins within their bound.

    Texts generated from one template have no rare shingles, so they still match on the join keys.
    However, each shingle weighs at least 1, so the Hamming distance between bitmaps is a lower
    bound on their difference, and the join condition prunes most such pairs.
    """

    def quantize_weight(weight_col: str) -> Column:
        return floor(F.log(_WEIGHT_QUANTIZATION_BASE, weight_col))

    postings = vectors.select(
        *("doc_id", "class_id", "size", "total", "private", "bitmap"),
        quantize_weight("total").alias("grade"),
        inline(arrays_zip("prefix", "reach")),
    )
    shingle_stats = postings.groupBy("prefix").agg(
        expr("max(struct(size, class_id)).class_id as largest"),
        collect_set("grade").alias("grades"),
    )
    eligible_bins = explode(
        F.filter("grades", lambda weight_bin: weight_bin <= quantize_weight("reach"))
    )
    probe_postings = join_skewed(postings, shingle_stats, ["prefix"]).where(
        "class_id <> largest"
    )
    probes = probe_postings.withColumn("grade", eligible_bins)
    inverted_index = postings.select("prefix", "grade", struct("*").alias("held"))
    hamming_sql = " + ".join(
        f"bit_count(bitmap[{i}] ^ held.bitmap[{i}])" for i in range(_BITMAP_WORDS)
    )
    max_difference_sql = f"{(1 - threshold) / (1 + threshold)}D * (total + held.total)"
    candidates = probes.join(inverted_index, ["prefix", "grade"]).where(
        "class_id <> held.class_id and total <= held.reach and held.total <= reach "
        f"and private + held.private + {hamming_sql} <= {max_difference_sql}"
    )
    return candidates.selectExpr("doc_id", "held.doc_id as other")


def _verified(candidates: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return edges ``a, b`` for ``doc_id, other`` pairs meeting the weighted Jaccard threshold."""

    def unpack_vector(vector: dict) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(vector["keys"], np.uint64), np.frombuffer(
            vector["weights"], "f4"
        )

    def is_similar(left: dict, right: dict) -> bool:
        intersection = compute_intersection_weight(
            *unpack_vector(left), *unpack_vector(right)
        )
        return intersection >= threshold * (
            left["total"] + right["total"] - intersection
        )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector_pairs = zip(batch["vector_a"], batch["vector_b"])
            similar_mask = [
                is_similar(left.as_py(), right.as_py()) for left, right in vector_pairs
            ]
            yield batch.select(["a", "b"]).filter(pa.array(similar_mask, pa.bool_()))

    ordered_pairs = candidates.selectExpr(
        "least(doc_id, other) as a", "greatest(doc_id, other) as b"
    )
    pairs = stage_and_clean_shuffle(ordered_pairs.where("a < b").distinct())
    n_pairs = pairs.count()
    if not n_pairs:
        return pairs
    candidate_ids = broadcast_if_small(
        pairs.selectExpr("explode(array(a, b)) as doc_id"), 2 * n_pairs
    )
    vectors = vectors.join(candidate_ids, "doc_id", "left_semi")
    for side in "ab":
        vector_sql = f"struct(keys, weights, total) as vector_{side}"
        pairs = pairs.join(vectors.selectExpr(f"doc_id as {side}", vector_sql), side)
    return stage_and_clean_shuffle(pairs.mapInArrow(verify, "a bigint, b bigint"))
