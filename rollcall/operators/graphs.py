"""Graph algorithms whose iteration count grows only logarithmically with path length."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rollcall.files.scratch import stage
from rollcall.operators.joins import join_skewed

# Approximate maximum number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    links: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a, b`` with its ``component``'s smallest node.

    Self-loops are ignored. Iterations alternate the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which never add edges. Between
    iterations each task also contracts the edges in its own partition, so a small graph converges
    immediately.
    """
    edges = links.where("a <> b").selectExpr(
        "greatest(a, b) as node", "least(a, b) as root"
    )
    while True:
        edges = stage(_contract_within_partitions(edges.distinct(), edges_per_chunk))
        if _is_star_forest(edges):
            roots = edges.selectExpr("root as node", "root").distinct()
            return edges.unionByName(roots).withColumnRenamed("root", "component")
        edges = _small_star(_large_star(edges))


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``start, next`` edges, one per start, to the ``final`` node with no outgoing edge.

    ``hops`` is the path length. Both are null for a path that reaches a cycle. Uses pointer
    jumping: each iteration doubles every unresolved path by appending the path that starts at its
    current node, and resolves at least one path as long as any can be resolved.
    """
    paths = stage(
        edges.selectExpr("start", "next", "next as at", "1L as hops", "false as ended")
    )
    prev_n_unresolved = None
    n_unresolved = paths.count()
    while n_unresolved not in (0, prev_n_unresolved):
        next_paths = paths.selectExpr(
            "start as at", "struct(at, hops, ended) as onward"
        )
        extended = join_skewed(
            paths.where("not ended"), next_paths, ["at"], "left"
        ).selectExpr(
            "start",
            "next",
            "coalesce(onward.at, at) as at",
            "hops + coalesce(onward.hops, 0) as hops",
            "coalesce(onward.ended, true) as ended",
        )
        paths = stage(paths.where("ended").unionByName(extended))
        prev_n_unresolved = n_unresolved
        n_unresolved = paths.where("not ended").count()
    return paths.selectExpr(
        "start", "next", "if(ended, at, null) as final", "if(ended, hops, null) as hops"
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each edge at the smallest neighbour of its root."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = join_skewed(edges, min_roots, ["root"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) as root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node, and all its other roots, at its smallest root."""
    joined = join_skewed(edges, _min_root_per_node(edges), ["node"])
    return joined.selectExpr(
        "if(root = smallest, node, root) as node", "smallest as root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) as (id, has_root)")
    nodes = endpoints.groupBy("id").agg(
        expr("bool_or(has_root) and count(*) > 1 as is_unsettled")
    )
    return nodes.where("is_unsettled").isEmpty()


def _contract_within_partitions(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Replace each chunk of edges with a star forest that has the same connected components.

    The helpers are nested so that they are serialised with the task, and executors do not need
    this package installed.
    """

    def build_star_forest(chunk: pd.DataFrame) -> pd.DataFrame:
        codes, ids = pd.factorize(pd.concat([chunk["node"], chunk["root"]]), sort=True)
        endpoints = codes.reshape(2, -1)
        root = np.arange(len(ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        star_edges = pd.DataFrame({"node": ids, "root": ids[root]})
        return star_edges[star_edges["node"] != star_edges["root"]]

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), edges_per_chunk):
                buffer.append(batch[start : start + edges_per_chunk])
                if sum(map(len, buffer)) >= edges_per_chunk:
                    yield build_star_forest(pd.concat(buffer))
                    buffer = []
        if buffer:
            yield build_star_forest(pd.concat(buffer))

    return edges.mapInPandas(contract_partition, edges.schema)
