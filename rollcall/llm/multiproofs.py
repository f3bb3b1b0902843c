"""Merkle multiproofs: inclusion proofs for many leaves at once, built within a single task.

A node's *coordinate* is its level (0 for leaves) and its index within that level. An internal node
is the hash of its children: ``ARITY`` consecutive nodes, or the remainder at the end of a level.

The paths of nearby leaves converge quickly, so instead of fetching every leaf's siblings, a task
identifies the few nodes it cannot derive from its own leaves. This is the "octopus" algorithm of
Aumasson and Endignoux, "Improving Stateless Hash-Based Signatures" (2018), for higher-arity trees.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rollcall.llm.arrays import sizes_to_offsets, ranges

ARITY = 8
# Length of a SHA-256 digest in lower-case hexadecimal.
DIGEST_CHARS = 64

Coordinate = tuple[int, int]


def hash_text(text: str) -> str:
    """Return the SHA-256 hex digest of a string, such as concatenated child digests."""
    return sha256(text.encode()).hexdigest()


def hash_parent_level(nodes: Sequence[str]) -> list[str]:
    """Hash each sibling group into its parent. ``nodes`` must start at a group boundary."""
    return [
        hash_text("".join(nodes[start : start + ARITY]))
        for start in range(0, len(nodes), ARITY)
    ]


def iter_level_sizes(n_leaves: int) -> Iterator[int]:
    """Yield the node count of each level below the root. A single leaf is its own root."""
    while n_leaves > 1:
        yield n_leaves
        n_leaves = -(-n_leaves // ARITY)


def find_required_nodes(leaf_indices: np.ndarray, n_leaves: int) -> list[Coordinate]:
    """Return the minimal set of additional nodes needed to prove the leaves at ``leaf_indices``."""
    return [
        (level, index)
        for level, (path_indices, child_indices, _) in enumerate(
            _iter_path_levels(leaf_indices, n_leaves)
        )
        for index in np.setdiff1d(
            child_indices, path_indices, assume_unique=True
        ).tolist()
    ]


@dataclass(frozen=True)
class ProofPaths:
    """Inclusion proofs for a set of leaves, with shared steps stored once.

    A step holds the concatenated siblings ``before`` and ``after`` a node. Row ``i`` of ``routes``
    holds the indices into ``steps`` for the path from leaf ``i`` to the ``root``.
    """

    root: str
    steps: pa.StructArray
    routes: np.ndarray


def expand_multiproof(
    leaf_indices: np.ndarray,
    leaves: Sequence[str],
    n_leaves: int,
    fetched_nodes: Mapping[Coordinate, str],
) -> ProofPaths:
    """Build proofs from the leaves and their ``find_required_nodes``, hashing each ancestor once."""
    digests, before, after = dict(zip(leaf_indices.tolist(), leaves)), [], []
    routes = np.empty((len(leaf_indices), 0), np.int64)
    for level, (path_indices, child_indices, offsets) in enumerate(
        _iter_path_levels(leaf_indices, n_leaves)
    ):
        nodes = [
            digests.get(index) or fetched_nodes[level, index]
            for index in child_indices.tolist()
        ]
        parents = (child_indices[offsets[:-1]] // ARITY).tolist()
        children_by_parent = dict(
            zip(
                parents, ("".join(nodes[start:end]) for start, end in pairwise(offsets))
            )
        )
        step_indices = len(before) + np.searchsorted(
            path_indices, leaf_indices // ARITY**level
        )
        routes = np.column_stack([routes, step_indices])
        for parent, slot in zip(
            *(array.tolist() for array in np.divmod(path_indices, ARITY))
        ):
            before.append(children_by_parent[parent][: slot * DIGEST_CHARS])
            after.append(children_by_parent[parent][(slot + 1) * DIGEST_CHARS :])
        digests = {
            parent: hash_text(children)
            for parent, children in children_by_parent.items()
        }
    sibling_arrays = [pa.array(siblings, pa.string()) for siblings in (before, after)]
    return ProofPaths(
        digests[0],
        pa.StructArray.from_arrays(sibling_arrays, ["before", "after"]),
        routes,
    )


def _iter_path_levels(
    leaf_indices: np.ndarray, n_leaves: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each level's path nodes, all nodes in their sibling groups, and the group offsets."""
    path_indices = np.unique(leaf_indices)
    for level_size in iter_level_sizes(n_leaves):
        parents = np.unique(path_indices // ARITY)
        child_counts = np.minimum(ARITY, level_size - parents * ARITY)
        yield path_indices, ranges(parents * ARITY, child_counts), sizes_to_offsets(
            child_counts
        )
        path_indices = parents
