"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rollcall.llm import near_duplicates
from rollcall.llm.arrays import mix
from rollcall.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from rollcall.llm.weighted_sets import compute_weighted_minhash
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    to_multiset,
    documents,
    replace_random_words,
    generate_text,
)


def reference_clusters(texts: list[str], threshold: float = 0.8) -> dict[int, int]:
    shingles = {}
    for text in texts:
        words = re.findall(r"[0-9a-z]+", text.lower())
        shingles[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(shingle for counts in shingles.values() for shingle in counts)
    idf = {shingle: 2 - math.log(n, len(shingles)) for shingle, n in doc_freqs.items()}
    weights = [
        Counter({s: n * idf[s] for s, n in shingles[text].items()}) for text in texts
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (weights[a] & weights[b]).total() >= threshold * (
            weights[a] | weights[b]
        ).total():
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))


def collect_clusters(docs_df, *args, **kwargs) -> dict[int, int]:
    rows = cluster_near_duplicates(docs_df, *args, **kwargs).collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.class_id for row in rows}


@pytest.mark.parametrize("seed", range(3))
def test_minhash_match_rate_approximates_weighted_jaccard(seed):
    rng = np.random.default_rng(seed)
    keys = mix(np.arange(1, 301, dtype=np.uint64) + np.uint64(1000 * seed))
    weights_a = rng.exponential(2, 300)
    weights_b = weights_a * rng.uniform(0.3, 3, 300)
    jaccard = np.minimum(weights_a, weights_b)[:250].sum() / (
        np.maximum(weights_a, weights_b)[:250].sum() + weights_a[250:].sum()
    )
    signature = compute_weighted_minhash(keys, weights_a, 4000)
    matches = signature == compute_weighted_minhash(keys[:250], weights_b[:250], 4000)
    assert matches.mean() == pytest.approx(jaccard, abs=0.03)


def test_clusters_near_threshold_match_all_pairs_reference(spark):
    rng = random.Random(1)
    passage, texts = generate_text(rng, 60), []
    for _ in range(6):
        original = generate_text(rng, 150)
        texts += [original, original.upper(), f"{generate_text(rng, 60)} {passage}"]
        texts += [
            replace_random_words(rng, original, n_edits)
            for n_edits in (1, 2, 3, 3, 4, 6)
        ]
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += ["la " * 40 + "di " * 10, "la " * 39 + "di " * 10, "la " * 10 + "di " * 40]
    rng.shuffle(texts)
    expected = reference_clusters(texts)
    assert 10 < len(set(expected.values())) < 40
    assert collect_clusters(documents(spark, texts), block_bytes=5000) == expected


def test_finds_all_duplicates_among_false_positives_in_large_lsh_bucket(
    spark, spread_out
):
    rng = random.Random(2)
    passage, texts = generate_text(rng, 120), []
    for _ in range(25):
        text = f"{passage} {generate_text(rng, 30)}"
        texts += [text, text + " more"]
    # With one hash per band, the shared passage puts nearly all texts in the same LSH bucket.
    lsh_settings = SimilaritySettings(bands=6, band_size=1)
    assert collect_clusters(documents(spark, texts), lsh_settings) == {
        n: n - n % 2 for n in range(50)
    }


def test_large_near_duplicate_group_forms_single_cluster(spark):
    rng = random.Random(3)
    original = generate_text(rng, 400)
    long_text = generate_text(rng, 60_000)
    texts = [
        original,
        *(replace_random_words(rng, original, 2) for _ in range(199)),
        long_text,
        replace_random_words(rng, long_text, 50),
    ]
    texts += [generate_text(rng, 30) for _ in range(400)]
    expected = {n: 0 if n < 200 else 200 if n == 201 else n for n in range(len(texts))}
    assert collect_clusters(documents(spark, texts)) == expected


def test_templated_texts_cluster_correctly_with_few_pair_verifications(
    spark, monkeypatch
):
    rng, n_docs = random.Random(4), 2_000
    slots = [(generate_text(rng, 9), generate_text(rng, 2).split()) for _ in range(30)]
    texts = [
        " ".join(f"{prefix} {rng.choice(choices)}" for prefix, choices in slots)
        for _ in range(n_docs)
    ]
    shingles = [{*zip(*(text.split()[i:] for i in range(5)))} for text in texts]
    vocabulary = set().union(*shingles)
    incidence = np.array(
        [
            [shingle in doc_shingles for shingle in vocabulary]
            for doc_shingles in shingles
        ],
        float,
    )
    overlap = (
        incidence * (2 - np.log(incidence.sum(axis=0)) / np.log(n_docs)) @ incidence.T
    )
    adjacency = overlap >= 0.8 * (
        np.add.outer(overlap.diagonal(), overlap.diagonal()) - overlap
    )
    labels = np.arange(n_docs)
    while (
        labels != (min_labels := np.where(adjacency, labels, n_docs).min(axis=1))
    ).any():
        labels = min_labels

    def count_and_verify(candidates_df, *args):
        pairs_df = candidates_df.selectExpr(
            "least(doc_id, other)", "greatest(doc_id, other)"
        )
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(candidates_df, *args)

    pair_counts = []
    original_verify = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    assert collect_clusters(documents(spark, texts)) == dict(enumerate(labels))
    assert 1 < len(set(labels)) < n_docs and sum(pair_counts) < 0.05 * math.comb(
        n_docs, 2
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(1, None), (2, ""), (3, "..."), (4, "!!"), (5, "...")]
    rows += [
        (6, "Two words"),
        (7, "two, WORDS"),
        (8, "two"),
        (8, "two"),
        (None, "no id"),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 digest", "2 row", "3 kept"
    )
    assert collect_clusters(docs_df) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 3, 6: 6, 7: 6, 8: 8}
    expected = [(1, None), (3, "..."), (4, "!!"), (6, "Two words"), (8, "two")]
    assert to_multiset(drop_near_duplicates(docs_df)) == Counter(
        (*row, 1, 2, 3) for row in expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert collect_clusters(documents(spark, [])) == {}
