"""Merkle manifests: one root digest for a whole corpus, and an inclusion proof per document.

Each row is a *leaf*. The leaves of one group, such as a language, are sorted by id and form a
*tree* whose root is the group's *subroot*. The subroots, ordered by group, are the leaves of the
top tree, whose root is the manifest root.

Proofs are as large as the documents themselves, so they are never shuffled or stored. Instead, the
requested leaves are split into partitions of adjacent leaves. Each partition lists the few nodes it
cannot derive, a single join fetches them all, and the proofs are built locally (``multiproofs``).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
)
from pyspark.sql.types import StructType

from rollcall.files.paths import SharedPath
from rollcall.files.scratch import stage
from rollcall.files.versions import VersionedFolder
from rollcall.llm.arrays import sizes_to_offsets, mark_run_starts
from rollcall.llm.corpus import unnest_row
from rollcall.llm.multiproofs import (
    ARITY,
    expand_multiproof,
    hash_parent_level,
    iter_level_sizes,
    find_required_nodes,
)
from rollcall.operators.joins import broadcast_if_small, join_skewed
from rollcall.operators.ordering import first_per_key, number_rows

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
LEAVES_PER_PARTITION = 4096
# Number of levels a task builds above each block of nodes, so that a tree needs few passes.
LEVELS_PER_PASS = 4

_TOP_TREE_ID = -1
_LEAF_POSITION_COLUMNS = ["tree", "place", "n_leaves"]
_TABLE_SCHEMAS = {
    "leaves": "doc_id bigint, leaf string, tree bigint, place bigint, n_leaves bigint",
    "nodes": "tree bigint, level int, place bigint, digest string, n_leaves bigint",
    "groups": "group string, tree bigint, n_leaves bigint, subroot string",
    "summary": "root string, n_groups bigint, columns array<string>",
}
_NODE_KEY = ["tree", "level", "place"]
_PROOF_SCHEMA = (
    "subroot string, root string, proof array<struct<before: string, after: string>>"
)


@dataclass(frozen=True)
class Manifest:
    """One version of a manifest on shared storage."""

    path: SharedPath

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Return the latest manifest version written to the folder."""
        return cls(VersionedFolder(SharedPath(spark, folder)).current().path)

    @property
    def root(self) -> str | None:
        """The root digest of the corpus, or None if the corpus was empty."""
        return self._table("summary").first().root

    def leaves(self) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf``, ``tree``, index (``place``) and ``n_leaves``."""
        return self._table("leaves")

    def groups(self) -> DataFrame:
        """Return each ``group`` with its ``tree``, ``n_leaves`` and ``subroot``."""
        return self._table("groups")

    def prove(
        self, requested_leaves: DataFrame, partition_size: int = LEAVES_PER_PARTITION
    ) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` to rows from ``leaves``. Duplicates are allowed.

        A proof has one step per level up to the root, holding the concatenated siblings ``before``
        and ``after`` the path. Both roots are computed from the partition's leaves and the fetched
        nodes. Other columns are preserved unless they share a name with an added column.
        """
        n_groups = self._table("summary").first().n_groups
        rows = stage(
            requested_leaves.select(
                *_LEAF_POSITION_COLUMNS, "leaf", struct("*").alias("row")
            )
        )
        numbered = number_rows(rows, ["tree", "place"], "number")
        partitioned = numbered.withColumn(
            "partition", expr(f"(number - 1) div {partition_size}")
        )

        def list_partition_nodes(leaves: pa.Table) -> pa.Table:
            return _list_required_nodes(leaves, n_groups)

        def build_partition_proofs(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
            return _attach_proofs(leaves, nodes, n_groups)

        positions = partitioned.select("partition", *_LEAF_POSITION_COLUMNS).groupBy(
            "partition"
        )
        required_nodes = positions.applyInArrow(
            list_partition_nodes,
            "asker bigint, tree bigint, level bigint, place bigint",
        )
        fetched_nodes = join_skewed(required_nodes, self._all_nodes(), _NODE_KEY)
        schema = StructType([rows.schema["row"], *StructType.fromDDL(_PROOF_SCHEMA)])
        cogrouped = partitioned.groupBy("partition").cogroup(
            fetched_nodes.groupBy("asker")
        )
        proof_columns = {name: col(name) for name in schema.names[1:]}
        return unnest_row(
            cogrouped.applyInArrow(build_partition_proofs, schema), proof_columns
        )

    def verify(
        self, docs: DataFrame, partition_size: int = LEAVES_PER_PARTITION
    ) -> DataFrame:
        """Verify each input row against the manifest leaf with the same ``doc_id``.

        Returns ``doc_id``; the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``;
        ``folded_root``, the root recomputed from the input row and that proof; and ``verified``,
        whether it equals the manifest root. If several leaves share the id (null ids match each
        other), the leaf with the same digest is used, falling back to the first. Unknown ids are
        unverified, with nulls in the remaining columns. Duplicate rows each get a result, and
        columns not covered by the leaf digest are ignored.
        """
        columns = self._table("summary").first().columns
        input_digests = stage(
            docs.select(
                _build_null_safe_id(), compute_leaf_digest(columns).alias("claim")
            )
        )
        leaves = self.leaves().select(
            _build_null_safe_id(),
            struct("leaf", *_LEAF_POSITION_COLUMNS).alias("entry"),
        )
        order_by = ["entry.tree", "entry.place"]
        leaf_by_digest = first_per_key(
            leaves.selectExpr("entry.leaf as claim", "entry"), ["claim"], order_by
        )
        leaf_by_id = first_per_key(leaves, ["id"], order_by).withColumnRenamed(
            "entry", "first"
        )
        joined = join_skewed(
            join_skewed(input_digests, leaf_by_digest, ["claim"], "left"),
            leaf_by_id,
            ["id"],
            "left",
        )
        joined = stage(
            joined.selectExpr("id.doc_id", "claim", "coalesce(entry, first) as entry")
        )
        matched = joined.filter("entry is not null").select(
            "doc_id", "claim", "entry.*"
        )
        computed_root = compute_root_from_proof(col("claim"), col("proof")).alias(
            "folded_root"
        )
        with_proofs = self.prove(matched, partition_size).select(
            "doc_id", "leaf", "subroot", "root", "proof", computed_root
        )
        unmatched = joined.filter("entry is null").select("doc_id")
        results = with_proofs.unionByName(unmatched, allowMissingColumns=True)
        return results.withColumn(
            "verified", (col("folded_root") == self.root).eqNullSafe(True)
        )

    def _table(self, name: str) -> DataFrame:
        reader = self.path.spark.read.schema(_TABLE_SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet((self.path / name).uri)

    def _all_nodes(self) -> DataFrame:
        nodes = self._table("nodes").unionByName(_leaves_to_nodes(self.leaves()))
        return nodes.selectExpr("tree", "bigint(level) as level", "place", "digest")


def write_manifest(
    docs: DataFrame,
    folder: str,
    columns: Sequence[str] = LEAF_COLUMNS,
    group: str = "lang",
) -> Manifest:
    """Publish a manifest covering ``columns`` of every row, with one tree per ``group`` value.

    Groups are sorted by their UTF-8 bytes, nulls first. Leaves are sorted by ``doc_id``, nulls
    first, then by digest; duplicate rows each get a leaf. Null and empty values hash differently,
    and texts are hashed in full regardless of length. Empty input has no root. Other columns are
    ignored.
    """
    # The "+" prefix keeps the null group distinct from the empty string and sorts it first.
    group_key = coalesce(concat(lit("+"), col(group).cast("string")), lit("")).alias(
        "name"
    )
    doc_id = col("doc_id").cast("bigint")
    leaf = compute_leaf_digest(columns).alias("leaf")
    rows = number_rows(
        stage(docs.select(group_key, doc_id, leaf)),
        ["name", "doc_id", "leaf"],
        "number",
    )
    group_stats = rows.groupBy("name").agg(
        F.min("number").alias("first"), count("*").alias("n_leaves")
    )
    trees = number_rows(group_stats, ["first"], "tree").withColumn(
        "tree", col("tree") - 1
    )
    n_groups, max_leaves = trees.agg(count("*"), F.max("n_leaves")).first()
    with_tree = join_skewed(rows, broadcast_if_small(trees, n_groups), ["name"])

    with VersionedFolder(SharedPath(docs.sparkSession, folder)).publish() as path:
        manifest = Manifest(path)
        _write_and_reload(
            with_tree.withColumn("place", expr("number - first")), path, "leaves"
        )
        subroots = _build_trees(
            _leaves_to_nodes(manifest.leaves()), max_leaves or 0, path, "groups"
        )
        groups = trees.join(subroots.selectExpr("tree", "digest as subroot"), "tree")
        _write_and_reload(
            groups.withColumn("group", expr("substr(nullif(name, ''), 2)")),
            path,
            "groups",
        )
        top_leaves = manifest.groups().selectExpr(
            f"{_TOP_TREE_ID}L as tree",
            "tree as place",
            "subroot as leaf",
            f"{n_groups}L as n_leaves",
        )
        root = _build_trees(
            _write_and_reload(_leaves_to_nodes(top_leaves), path, "nodes", "subroots"),
            n_groups,
            path,
            "top",
        )
        summary = {
            "n_groups": lit(n_groups).cast("bigint"),
            "columns": lit(list(columns)),
        }
        _write_and_reload(
            root.agg(F.max("digest").alias("root")).withColumns(summary),
            path,
            "summary",
        )
    return manifest


def compute_leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Hash a row, encoding each column as ``<byte length>:<value>``, or ``-`` if null."""
    values = (col(column).cast("string") for column in columns)
    fields = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof, without reading the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def _build_null_safe_id() -> Column:
    """Wrap the id in a struct to make a null-safe join key."""
    return struct(col("doc_id").cast("bigint").alias("doc_id")).alias("id")


def _leaves_to_nodes(leaves: DataFrame) -> DataFrame:
    return leaves.selectExpr(
        "tree", "0 as level", "place", "leaf as digest", "n_leaves"
    )


def _write_and_reload(
    rows: DataFrame, path: SharedPath, table: str, subdir: str = "all"
) -> DataFrame:
    uri = (path / table / subdir).uri
    rows.select(StructType.fromDDL(_TABLE_SCHEMAS[table]).names).write.parquet(uri)
    return path.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(uri)


def _build_trees(
    nodes: DataFrame, max_leaves: int, path: SharedPath, subdir_prefix: str
) -> DataFrame:
    """Build and write all levels above the given leaves, and return the root of each tree."""
    roots = nodes.filter("n_leaves = 1")
    for level in range(0, len(list(iter_level_sizes(max_leaves))), LEVELS_PER_PASS):
        base_nodes = nodes.filter(f"level = {level} and n_leaves > {ARITY**level}")
        blocks = base_nodes.withColumn(
            "block", expr(f"place div {ARITY**LEVELS_PER_PASS}")
        )
        upper_nodes = blocks.groupBy("tree", "block").applyInArrow(
            _build_upper_levels, _TABLE_SCHEMAS["nodes"]
        )
        nodes = _write_and_reload(
            upper_nodes, path, "nodes", f"{subdir_prefix}-above-{level}"
        )
        roots = roots.union(nodes.filter(f"n_leaves <= pow({ARITY}, level)"))
    return roots


def _build_upper_levels(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    first_node, digests, nodes = (
        block[:1].to_pylist()[0],
        block["digest"].to_pylist(),
        [],
    )
    height, start_index = (
        len(list(iter_level_sizes(first_node["n_leaves"]))),
        first_node["place"],
    )
    for level in range(
        first_node["level"] + 1, min(first_node["level"] + LEVELS_PER_PASS, height) + 1
    ):
        digests, start_index = hash_parent_level(digests), start_index // ARITY
        nodes += [
            first_node | {"level": level, "place": index, "digest": digest}
            for index, digest in enumerate(digests, start=start_index)
        ]
    return pa.Table.from_pylist(nodes, block.drop_columns("block").schema)


def _group_by_tree(leaves: pa.Table) -> Iterator[tuple[int, int, pa.Table]]:
    """Yield the tree id, total leaf count and rows for each tree in a sorted partition."""
    tree_starts = np.flatnonzero(mark_run_starts(leaves["tree"].to_numpy())).tolist()
    for start, end in pairwise([*tree_starts, len(leaves)]):
        yield leaves["tree"][start].as_py(), leaves["n_leaves"][start].as_py(), leaves[
            start:end
        ]


def _list_required_nodes(leaves: pa.Table, n_groups: int) -> pa.Table:
    """Return the keys of the nodes a partition must fetch from its group trees and the top tree."""
    node_keys = [
        (_TOP_TREE_ID, *node)
        for node in find_required_nodes(leaves["tree"].to_numpy(), n_groups)
    ]
    for tree, n_leaves, tree_leaves in _group_by_tree(leaves.sort_by("tree")):
        node_keys += [
            (tree, *node)
            for node in find_required_nodes(tree_leaves["place"].to_numpy(), n_leaves)
        ]
    partition_ids = np.full(len(node_keys), leaves["partition"][0].as_py())
    return pa.table(
        [partition_ids, *np.array(node_keys, np.int64).reshape(-1, 3).T],
        ["asker", *_NODE_KEY],
    )


def _attach_proofs(leaves: pa.Table, nodes: pa.Table, n_groups: int) -> pa.Table:
    """Return a partition's rows with proofs built from its leaves and the fetched nodes."""
    nodes_by_tree = defaultdict(dict)
    for node in nodes.to_pylist():
        nodes_by_tree[node["tree"]][node["level"], node["place"]] = node["digest"]
    leaves = leaves.sort_by("number")
    group_paths = {
        tree: expand_multiproof(
            tree_leaves["place"].to_numpy(),
            tree_leaves["leaf"].to_pylist(),
            n_leaves,
            nodes_by_tree[tree],
        )
        for tree, n_leaves, tree_leaves in _group_by_tree(leaves)
    }
    subroots = [paths.root for paths in group_paths.values()]
    top_paths = expand_multiproof(
        np.array(list(group_paths)), subroots, n_groups, nodes_by_tree[_TOP_TREE_ID]
    )
    steps = [top_paths.steps, *(paths.steps for paths in group_paths.values())]
    step_indices = [
        np.hstack([paths.routes + offset, np.tile(top_indices, (len(paths.routes), 1))])
        for paths, top_indices, offset in zip(
            group_paths.values(), top_paths.routes, np.cumsum([*map(len, steps)])
        )
    ]
    counts, depths = zip(*(indices.shape for indices in step_indices))
    proof_steps = pa.concat_arrays(steps).take(
        np.concatenate([indices.ravel() for indices in step_indices])
    )
    return pa.table(
        {
            "row": leaves["row"],
            "subroot": pa.array(subroots).take(
                np.repeat(np.arange(len(counts)), counts)
            ),
            "root": pa.repeat(top_paths.root, len(leaves)),
            "proof": pa.ListArray.from_arrays(
                sizes_to_offsets(np.repeat(depths, counts)), proof_steps
            ),
        }
    )
