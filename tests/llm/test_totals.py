"""Test multi-layer aggregation of corpus-wide totals against local counts."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm.arrays import CHUNK_BYTES, factorize_keys, mix
from rollcall.llm.totals import MAX_FAN_OUT, StoredBlocks, _Layer, with_corpus_totals
from rollcall.llm.words import WHITE_SPACE, split_words
from tests.llm.support import documents, get_physical_plan, generate_text


def compute_word_totals(docs, **options):
    """Return the corpus frequency of each word in each document, keyed by ``doc_id``."""

    def count_words(batch):
        words = split_words(batch["text"], WHITE_SPACE)
        keys = words.hashes()
        return SimpleNamespace(
            keys=keys, counts=np.ones(len(keys)), rows=batch, bounds=words.bounds
        )

    def finalize(block, totals):
        totals_by_doc = pa.ListArray.from_arrays(block.bounds.astype(np.int32), totals)
        return pa.table({"doc_id": block.rows["doc_id"], "totals": totals_by_doc})

    schema = "doc_id bigint, totals array<bigint>"
    return dict(
        with_corpus_totals(docs, count_words, finalize, schema, **options).collect()
    )


@pytest.mark.parametrize("max_fan_out", [MAX_FAN_OUT, 7, 4])
def test_totals_match_local_counts_with_one_to_three_layers(spark, max_fan_out):
    rng = random.Random(1)
    texts = [f"the {generate_text(rng, rng.randint(0, 40))} the" for _ in range(80)] + [
        None,
        "",
    ] * 10
    expected = Counter(word for text in texts for word in (text or "").split())
    assert compute_word_totals(
        documents(spark, texts), block_bytes=400, max_fan_out=max_fan_out
    ) == {
        n: [expected[word] for word in (text or "").split()]
        for n, text in enumerate(texts)
    }


def test_layers_handle_corpus_without_words(spark):
    docs = documents(spark, [None, "", " "] * 3)
    assert compute_word_totals(docs, block_bytes=40, max_fan_out=3) == {
        n: [] for n in range(9)
    }


def test_hot_key_requests_per_bucket_are_bounded_by_fan_out():
    layer, senders, key = _Layer(1000, 1, 12), range(1000), mix(np.ones(1, np.uint64))
    while layer.n_groups > 1:
        requests = (layer.questions(sender, key, np.ones(1)) for sender in senders)
        senders, layer = (
            Counter(request["bucket"][0].as_py() for request in requests),
            layer.following,
        )
        assert max(senders.values()) <= 12
    assert len(senders) == 1


def test_100_tb_needs_two_layers_with_about_one_bucket_per_block():
    block_layer = _Layer((100 << 40) // CHUNK_BYTES, 1, MAX_FAN_OUT)
    last_layer = block_layer.following.following
    assert last_layer.n_groups == 1 and last_layer.n_ranges == pytest.approx(
        block_layer.n_groups, rel=0.01
    )


def test_stored_blocks_aggregate_floats_derived_from_previous_totals(spark):
    keys = np.array([1, 1 << 63], np.uint64)

    def pack(batch):
        return pa.table({"n": [len(batch)]})

    def count(row, _):
        return keys, np.full(2, row["n"][0].as_py())

    def compute_shares(row, totals):
        return keys, np.array([3, -2]) * row["n"][0].as_py() / totals[0]

    def emit_totals(_, totals):
        return pa.table({"totals": [np.concatenate(totals)]})

    docs = spark.range(50).selectExpr("id as doc_id", "'' as text")
    with StoredBlocks.of(
        docs, pack, "n bigint", block_bytes=200, max_fan_out=3
    ) as blocks:
        blocks = blocks.with_totals(count).with_totals(
            compute_shares, lambda sums: np.rint(sums + 10)
        )
        totals_df = blocks.with_totals(count, elect=True).map(
            emit_totals, "totals array<bigint>"
        )
        actual = np.array([row.totals for row in totals_df.collect()])
        assert "Exchange" not in get_physical_plan(totals_df)
    assert len(actual) > 3 and (actual[:, :4] == [50, 50, 13, 8]).all()
    assert (np.sort(actual[:, 4:].T) == [100] * (len(actual) - 1) + [101]).all()
    assert not spark.catalog.tableExists(blocks.table)


@pytest.mark.parametrize("spread", [mix, lambda keys: keys, lambda keys: keys[:0]])
def test_factorize_distinguishes_keys_differing_only_in_low_bits(spread):
    keys = spread(np.random.default_rng(1).integers(0, 300, 1_000).astype(np.uint64))
    for actual, expected in zip(
        factorize_keys(keys), np.unique(keys, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()
