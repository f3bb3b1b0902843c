"""Tests for Merkle manifests and inclusion proofs against a full tree built in pure Python."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rollcall.llm import manifests
from rollcall.llm.manifests import Manifest, compute_root_from_proof, write_manifest
from rollcall.llm.multiproofs import find_required_nodes
from rollcall.llm.queries import audit_against_manifest
from tests.llm.support import to_multiset, generate_text

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes):
    """Return the root hash and each leaf's proof: the left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, positions):
            start = i - i % 8
            proof.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 8])))
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        positions = [i // 8 for i in positions]
    return nodes[0], proofs


def reference_proofs(rows):
    """Return ``(row, leaf, subroot, root, proof)`` for each row, in leaf order."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], compute_leaf_hash(row))
    ):
        groups[row[2]].append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [
        build_merkle_tree([compute_leaf_hash(row) for row in groups[lang]])
        for lang in langs
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    return [
        (row, compute_leaf_hash(row), subroot, root, proof + subroot_proof)
        for lang, (subroot, proofs), subroot_proof in zip(langs, trees, subroot_proofs)
        for row, proof in zip(groups[lang], proofs)
    ]


def reference_audit(rows, transform_row):
    expected, first_proof_by_leaf = Counter(), {}
    for row, leaf, subroot, root, proof in reference_proofs(rows):
        proof, node = first_proof_by_leaf.setdefault(leaf, proof), compute_leaf_hash(
            transform_row(row)
        )
        for left, right in proof:
            node = digest(left, node, right)
        proof_digest = digest(*(left + right for left, right in proof))
        expected[row[0], leaf, subroot, root, proof_digest, node, node == root] += 1
    return expected


def generate_corpus(counts_by_lang, seed=0):
    rng = random.Random(seed)
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    ids = rng.sample(range(-50, 10 * len(langs)), len(langs))
    sources = [None, "", "wéb"]
    lengths = [None, -1, 12]
    return [
        (
            doc_id,
            rng.choice(sources),
            lang,
            rng.choice(lengths),
            generate_text(rng, rng.randint(0, 3)),
        )
        for doc_id, lang in zip(ids, langs)
    ]


def tampered(row):
    """Simulate tampering by altering the text if the row's ``doc_id`` is divisible by 3."""
    return (*row[:4], row[4] + "!") if row[0] % 3 == 0 else row


@pytest.mark.parametrize(
    "sizes",
    [
        {"en": 1},
        {None: 1, "": 8, "Z": 9, "en": 4_200, "é": 64, "￿": 65, "\U00010000": 2},
        {f"lang{i}": 1 + i % 3 for i in range(73)},
    ],
    ids=["one leaf", "one large group", "many groups"],
)
def test_audit_matches_reference_tree(spark, sizes):
    rows = generate_corpus(sizes)
    docs_df, tampered_df = (
        spark.createDataFrame(data, SCHEMA) for data in (rows, [*map(tampered, rows)])
    )
    assert to_multiset(audit_against_manifest(docs_df, tampered_df)) == reference_audit(
        rows, tampered
    )


@pytest.mark.usefixtures("spread_out")
def test_stored_manifest_generates_proofs_for_subset_of_leaves(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifests, "LEVELS_PER_PASS", 1)
    rows = generate_corpus({"en": 600} | {f"lang{i}": i + 1 for i in range(11)}, seed=1)
    write_manifest(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    manifest = Manifest.read(spark, str(tmp_path))
    expected = {
        row[0]: rest for row, *rest in reference_proofs(rows) if row[0] % 7 == 0
    }
    proofs_df = manifest.prove(
        manifest.leaves().filter("doc_id % 7 = 0"), partition_size=6
    )
    actual = proofs_df.withColumn(
        "folded", compute_root_from_proof(col("leaf"), col("proof"))
    ).collect()
    assert expected == {
        row.doc_id: [row.leaf, row.subroot, row.root, [*map(tuple, row.proof)]]
        for row in actual
    }
    assert {row.folded for row in actual} == {manifest.root}
    group_sizes = manifest.groups().select("group", "n_leaves").collect()
    assert dict(group_sizes) == Counter(row[2] for row in rows)


@pytest.mark.parametrize("n_leaves", [1, 8, 9, 513, 3_000])
def test_required_nodes_are_exactly_the_non_derivable_siblings(n_leaves):
    rng = random.Random(n_leaves)
    for size in (1, 5, 200, n_leaves):
        leaf_indices = rng.sample(range(n_leaves), min(size, n_leaves))
        path_nodes, siblings, level = set(), set(), 0
        while 8**level < n_leaves:
            for i in (leaf_index // 8**level for leaf_index in leaf_indices):
                path_nodes.add((level, i))
                sibling_indices = range(i - i % 8, i - i % 8 + 8)
                siblings |= {
                    (level, j) for j in sibling_indices if j * 8**level < n_leaves
                }
            level += 1
        assert find_required_nodes(np.array(leaf_indices), n_leaves) == sorted(
            siblings - path_nodes
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    base_row = (5, "web", "en", 1, "a")
    rows = [
        base_row,
        base_row,
        (5, "web", "en", 1, "b"),
        (5, "web", "de", 1, "a"),
        (None,) * 5,
    ]
    rows += [
        (None, None, None, None, ""),
        (6, "-", "en", 0, None),
        (7, "", "en", 0, "é" * 10**6),
    ]
    colliding_columns = [
        "leaf",
        "tree",
        "place",
        "name",
        "number",
        "row",
        "id",
        "claim",
        "root",
        "proof",
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(colliding_columns, lit(1))
    )
    unmatched_df = docs_df.filter("doc_id = 6").withColumn("doc_id", lit(99))
    expected = reference_audit(rows, lambda row: row) + Counter(
        [(99, *[None] * 5, False)]
    )
    assert (
        to_multiset(audit_against_manifest(docs_df, docs_df.union(unmatched_df)))
        == expected
    )


def test_empty_manifest_has_no_root_and_rejects_all_rows(spark, tmp_path):
    manifest = write_manifest(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert manifest.root is None
    docs_df = spark.createDataFrame([(1, "web", "en", 1, "a")], SCHEMA)
    assert manifest.verify(docs_df).select("doc_id", "verified").collect() == [
        (1, False)
    ]
