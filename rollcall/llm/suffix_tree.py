"""Score documents with a probabilistic suffix tree (a variable-order Markov model).

Based on Ron, Singer and Tishby, "The Power of Amnesia" (1996). A *context* is the few tokens that
precede a token, and its *suffix* is the context without its first token. The tree retains frequent
contexts whose next-token distribution differs from that of their suffix. Each token is scored using
its longest retained context.

The tree grows with the corpus, so it is never collected: each block of documents receives global
totals only for its own contexts. A *phrase* is an n-gram made of a context and its next token.
Phrases are counted one depth at a time, and the frequent ones become the contexts of the next depth.
This pruning is lossless, because a phrase is never more frequent than its substrings. Deep phrases
are few, so they are counted in a single step. Among the blocks that contain a phrase, one is
*elected* as its owner, so that the divergence test counts the phrase only once.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rollcall.llm.arrays import (
    CHUNK_BYTES,
    sizes_to_offsets,
    factorize_keys,
    decode_byte_planes,
    mark_run_starts,
    label_runs,
    sort_keys_with_indices,
    encode_byte_planes,
)
from rollcall.llm.corpus import stage_and_clean_shuffle, text_or_empty
from rollcall.llm.totals import StoredBlocks
from rollcall.llm.words import WHITE_SPACE, split_words

# End-of-document token. Within a context, it marks the start of the document.
_END_TOKEN = np.uint64(1)
# The hash of the empty context, which is node 0 of the tree.
_ROOT = 0
# Multiplies the context hash before a token hash is added, making the result order-sensitive.
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of initial depths that each get their own counting step.
_SHALLOW_DEPTHS = 3
# Additive smoothing constant for the unigram baseline.
_BASE_PSEUDOCOUNT = 0.1

_TOKEN_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, training array<boolean>, n_tokens array<bigint>, train_tokens bigint, "
    "vocabulary binary, codes binary"
)
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double, mean_context double"
)


@dataclass(frozen=True)
class TreeSettings:
    """Pruning and smoothing parameters for the suffix tree.

    A context has at most ``max_depth`` tokens, and precedes at least ``min_count`` training tokens.
    Its Kullback-Leibler divergence from its suffix is at least ``min_divergence`` nats.
    ``discount``, between 0 and 1, is subtracted from each next-token count and redistributed
    according to the suffix's distribution (absolute discounting).
    """

    max_depth: int = 5
    min_count: int = 5
    min_divergence: float = 0.005
    discount: float = 0.9

    @property
    def steps(self) -> list[range]:
        """The depths that each counting step covers."""
        boundaries = [
            *range(min(_SHALLOW_DEPTHS, self.max_depth) + 1),
            self.max_depth + 1,
        ]
        return [range(*bounds) for bounds in pairwise(boundaries)]


def score_with_suffix_tree(
    docs: DataFrame,
    is_training: Column,
    settings: TreeSettings = TreeSettings(),
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train a tree on the rows where ``is_training`` is true, and score every row with it.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Tokens are
    identified by 64-bit hashes, and those unseen in training share one out-of-vocabulary symbol.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``score`` (the text's log10 probability), ``base_score`` (the same under an add-0.1 unigram
    baseline) and ``mean_context`` (the mean length of the contexts used).

    Null or empty text yields only the end token, and rows with a null ``is_training`` are held out.
    Duplicate rows and rows with a null id are each counted and scored. Scores are 0 if there is no
    training data, and empty input returns no rows. A document is never truncated or split across
    blocks, regardless of length. Other columns are ignored.
    """
    training = coalesce(is_training, lit(False)).alias("training")
    rows = docs.select(col("doc_id").cast("bigint"), text_or_empty(), training)

    def make_block_fn(method: Callable) -> Callable:
        return lambda row, totals: method(_Block(row, totals, settings, train_tokens))

    with StoredBlocks.of(
        rows, _encode_block, _TOKEN_BLOCK_SCHEMA, block_bytes
    ) as blocks:
        blocks_df = blocks.spark.table(blocks.table)
        train_tokens = blocks_df.agg(F.sum("train_tokens")).first()[0] or 0
        for _ in settings.steps:
            blocks = blocks.with_totals(make_block_fn(_Block.next_phrases), elect=True)
        blocks = blocks.with_totals(make_block_fn(_Block.elected_followers))
        blocks = blocks.with_totals(
            make_block_fn(_Block.excess_gains), settle=lambda excess: excess >= 0
        )
        blocks = blocks.with_totals(make_block_fn(_Block.retained_contexts))
        return stage_and_clean_shuffle(
            blocks.map(make_block_fn(_Block.scores), _SCORE_SCHEMA)
        )


def _encode_block(rows: pa.Table) -> pa.Table:
    """Dictionary-encode a block as one row: a sorted vocabulary and each token's index into it."""
    words = split_words(rows["text"], WHITE_SPACE)
    vocabulary, vocab_idx = factorize_keys(
        np.append(words.vocabulary_hashes(), _END_TOKEN)
    )
    codes = np.insert(
        vocab_idx.astype(np.uint32).take(words.codes), words.bounds[1:], vocab_idx[-1]
    )
    n_tokens = np.diff(words.bounds) + 1
    return pa.table(
        {
            "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
            "training": [rows["training"].to_pylist()],
            "n_tokens": [n_tokens],
            "train_tokens": [n_tokens[rows["training"].to_numpy()].sum()],
            "vocabulary": [vocabulary.tobytes()],
            "codes": [zstandard.compress(encode_byte_planes(codes), 1)],
        }
    )


@dataclass(frozen=True)
class _Level:
    """A block's distinct phrases at one depth, with their global totals and context flags.

    ``told`` packs each phrase's global count with an ownership flag in the lowest bit.
    """

    phrases: np.ndarray
    told: np.ndarray
    is_context: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The count of each phrase across the whole training set."""
        return self.told >> 1

    @cached_property
    def elected(self) -> np.ndarray:
        """Indices of the phrases this block owns. Phrases unseen in training have no owner."""
        return np.flatnonzero(
            (self.told.astype(np.uint8) & 1).view(bool) & (self.told > 1)
        )

    @cached_property
    def frequent(self) -> np.ndarray:
        """Indices of the phrases that are contexts at the next depth."""
        return np.flatnonzero(self.is_context)


@dataclass(frozen=True)
class _LongerLevel(_Level):
    """A level below the root.

    Phrase ``places[i]`` ends at token position ``at[i]``. ``ends`` has one end position per phrase.
    """

    at: np.ndarray
    places: np.ndarray
    ends: np.ndarray


class _Block:
    """A block's tokens and the subtree they reach, up to the depth counted so far.

    ``totals`` holds the phrase counts from each step, followed by: the number of distinct next
    tokens per context; whether each context of an owned phrase diverges; and whether any block
    retains each context. A *node* is the root or a frequent phrase, numbered in level order. For
    the next depth to count, the token at position ``at[i]`` follows the context ``before[i]``.
    """

    def __init__(
        self,
        row: pa.Table,
        totals: list[np.ndarray],
        settings: TreeSettings,
        train_tokens: int,
    ):
        self.row = row
        self.settings = settings
        self.train_tokens = train_tokens
        self.n_tokens = row["n_tokens"][0].values.to_numpy()
        self.training = row["training"][0].values.to_numpy(zero_copy_only=False)
        self.vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
        byte_planes = zstandard.decompress(row["codes"][0].as_py())
        self.codes = decode_byte_planes(byte_planes, np.uint32).astype(np.int64)
        self.tokens = self.vocabulary.take(self.codes)
        self.levels = []
        self.is_word = self.tokens != _END_TOKEN
        self.n_counted = len(totals)
        self.context_totals = totals[len(settings.steps) :]
        for depths, packed_counts in zip(settings.steps, totals):
            if depths.start == 0:
                self._take_in_tokens(packed_counts)
            else:
                self._take_in_phrases(len(depths), packed_counts)

    def next_phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the next step's phrases and their counts in this block's training documents."""
        is_training = np.repeat(self.training, self.n_tokens)
        if not self.n_counted:
            return self.vocabulary, np.bincount(self.codes, is_training)
        positions, phrases = self._candidates(len(self.settings.steps[self.n_counted]))
        held_out = np.sort(phrases.compress(~is_training.take(positions)))
        phrases.sort()
        run_starts = np.flatnonzero(mark_run_starts(phrases))
        phrases, counts = phrases.take(run_starts), np.diff(
            run_starts, append=len(phrases)
        )
        np.subtract.at(counts, np.searchsorted(phrases, held_out), 1)
        return phrases, counts

    def elected_followers(self) -> tuple[np.ndarray, np.ndarray]:
        """Count each context's distinct next tokens among the phrases this block owns."""
        contexts, nodes = self._by_key
        return contexts, np.bincount(self._elected_nodes(), minlength=len(nodes)).take(
            nodes
        )

    def excess_gains(self) -> tuple[np.ndarray, np.ndarray]:
        """Sum ``count * (gain - min_divergence)`` per context over the phrases this block owns.

        The gain is the log ratio of a token's probability given a context to its probability given
        the suffix, and the mean gain is the divergence. Probabilities use leave-one-out counts;
        with a large vocabulary, every context would otherwise appear to diverge.
        """
        probs = self._even_chances()
        excess = np.zeros(self._n_nodes)
        for depth, (level, nodes) in enumerate(zip(self.levels, self._nodes)):
            suffix_probs = (
                probs.take(self._suffixes(depth, level.ends)) if depth else probs
            )
            probs = self._smoothed(nodes, level.counts, suffix_probs, left_out=1)
            owned_idx = level.elected
            gains = (
                np.log((probs / suffix_probs).take(owned_idx))
                - self.settings.min_divergence
            )
            np.add.at(
                excess, nodes.take(owned_idx), gains * level.counts.take(owned_idx)
            )
        (contexts, context_nodes), tested_idx = self._by_key, self._tested()
        return contexts.take(tested_idx), excess.take(context_nodes.take(tested_idx))

    def retained_contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """Flag the divergent contexts among those this block tested, and all their suffixes."""
        contexts, context_nodes = self._by_key
        is_retained = np.zeros(self._n_nodes, bool)
        is_retained[context_nodes.take(self._tested())] = self.context_totals[1]
        for depth in range(len(self.levels) - 1, 1, -1):
            ends = self.levels[depth].ends.compress(
                is_retained.take(self._nodes[depth])
            )
            is_retained[self._nodes[depth - 1].take(self._suffixes(depth, ends))] = True
        return contexts, is_retained.take(context_nodes)

    def scores(self) -> pa.Table:
        """Return one row per document, scoring each token with its longest retained context."""
        is_retained = self._by_node(self.context_totals[2] > 0)
        unigram_counts = self.levels[0].counts
        probs = self._smoothed(
            self._nodes[0], unigram_counts, self._even_chances()
        ).take(self.codes)
        context_lengths = np.zeros(len(self.tokens), np.int16)
        for depth, (level, nodes) in enumerate(
            zip(self.levels[1:], self._nodes[1:]), start=1
        ):
            is_used = is_retained.take(nodes)
            level_probs = np.empty(len(nodes))
            used_idx = np.flatnonzero(is_used)
            match_idx = np.flatnonzero(is_used.take(level.places))
            suffix_probs = probs.take(level.ends.take(used_idx))
            positions = level.at.take(match_idx)
            level_probs[used_idx] = self._smoothed(
                nodes.take(used_idx), level.counts.take(used_idx), suffix_probs
            )
            probs[positions], context_lengths[positions] = (
                level_probs.take(level.places.take(match_idx)),
                depth,
            )
        doc_starts = sizes_to_offsets(self.n_tokens)[:-1]
        base_total = self.train_tokens + _BASE_PSEUDOCOUNT * (self._followers[0] + 1)
        base_scores = np.log10((unigram_counts + _BASE_PSEUDOCOUNT) / base_total)
        return pa.table(
            {
                "doc_id": self.row["doc_ids"][0].values,
                "held_out": ~self.training,
                "n_tokens": self.n_tokens,
                "n_known": np.add.reduceat(
                    (unigram_counts > 0).take(self.codes), doc_starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(doc_starts), self.train_tokens),
                "base_score": np.add.reduceat(base_scores.take(self.codes), doc_starts),
                "score": np.add.reduceat(np.log10(probs), doc_starts),
                "mean_context": np.add.reduceat(
                    context_lengths, doc_starts, dtype=np.int64
                )
                / self.n_tokens,
            }
        )

    def _extended(self, contexts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Hash the phrases formed by appending the tokens at ``positions`` to ``contexts``."""
        phrases = contexts * _ODD_MULTIPLIER
        phrases += self.tokens.take(positions)
        return phrases

    def _candidates(self, n_depths: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hashes of candidate phrases for the next ``n_depths`` depths.

        A longer context can be frequent only if every already counted context within it is frequent.
        """
        positions = [self.at]
        phrases = [self._extended(self.before, self.at)]
        if n_depths == 1:
            return positions[0], phrases[0]
        has_context = np.zeros(len(self.tokens) + 1, bool)
        has_context[self.at] = True
        for _ in range(n_depths - 1):
            extendable_idx = np.flatnonzero(has_context[1:].take(positions[-1]))
            positions.append(positions[-1].take(extendable_idx) + 1)
            phrases.append(
                self._extended(phrases[-1].take(extendable_idx), positions[-1])
            )
        return np.concatenate(positions), np.concatenate(phrases)

    def _is_frequent(self, packed_counts: np.ndarray) -> np.ndarray:
        return packed_counts >= 2 * max(1, self.settings.min_count)

    def _take_in_tokens(self, packed_counts: np.ndarray) -> None:
        """Add the root level. Frequent tokens become contexts; an end token starts the next document."""
        self.levels.append(
            _Level(self.vocabulary, packed_counts, self._is_frequent(packed_counts))
        )
        self.at = np.flatnonzero(np.roll(self.levels[0].is_context.take(self.codes), 1))
        self.before = self.tokens.take(self.at - 1)

    def _take_in_phrases(self, n_depths: int, packed_counts: np.ndarray) -> None:
        """Add one step's levels. Frequent phrases become contexts unless they end a document."""
        if n_depths > 1:
            step_keys = np.sort(self._candidates(n_depths)[1])
            step_keys = step_keys.compress(mark_run_starts(step_keys))
        for _ in range(n_depths):
            sorted_hashes, order = sort_keys_with_indices(
                self._extended(self.before, self.at)
            )
            run_starts, phrase_idx = label_runs(sorted_hashes)
            phrases = sorted_hashes.take(run_starts)
            positions = self.at.take(order)
            level_totals = (
                packed_counts.take(np.searchsorted(step_keys, phrases))
                if n_depths > 1
                else packed_counts
            )
            ends = positions.take(run_starts)
            is_context = self._is_frequent(level_totals) & self.is_word.take(ends)
            self.levels.append(
                _LongerLevel(
                    phrases, level_totals, is_context, positions, phrase_idx, ends
                )
            )
            extendable_idx = np.flatnonzero(is_context.take(phrase_idx))
            self.at, self.before = positions.take(
                extendable_idx
            ) + 1, sorted_hashes.take(extendable_idx)

    @cached_property
    def _phrase_at(self) -> list[np.ndarray]:
        """Lookup tables from end position to phrase index, for every depth except the last."""
        tables = [self.codes]
        for level in self.levels[1:-1]:
            tables.append(np.empty(len(self.tokens), np.int32))
            tables[-1][level.at] = level.places.astype(np.int32)
        return tables

    @cached_property
    def _nodes(self) -> list[np.ndarray]:
        """The node id of each phrase's context, per depth."""
        nodes = [np.zeros(len(self.vocabulary), np.int64)]
        next_id = 1
        for (prev_level, level), phrase_at in zip(
            pairwise(self.levels), self._phrase_at
        ):
            node_ids = np.empty(len(prev_level.phrases), np.int64)
            node_ids[prev_level.frequent] = np.arange(
                next_id, next_id + len(prev_level.frequent)
            )
            next_id += len(prev_level.frequent)
            nodes.append(node_ids.take(phrase_at.take(level.ends - 1)))
        return nodes

    def _suffixes(self, depth: int, ends: np.ndarray) -> np.ndarray:
        """For each phrase ending at ``ends``, return the index of its suffix at ``depth - 1``."""
        return self._phrase_at[depth - 1].take(ends)

    @property
    def _n_nodes(self) -> int:
        return 1 + sum(len(level.frequent) for level in self.levels[:-1])

    @cached_property
    def _occurrences(self) -> np.ndarray:
        counts = (level.counts.take(level.frequent) for level in self.levels[:-1])
        return np.concatenate([[self.train_tokens], *counts], dtype=float)

    @cached_property
    def _followers(self) -> np.ndarray:
        return self._by_node(self.context_totals[0].astype(float))

    @cached_property
    def _by_key(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted context hashes and their node ids. Totals are sent and received in this order."""
        frequent = (level.phrases.take(level.frequent) for level in self.levels[:-1])
        return sort_keys_with_indices(
            np.concatenate([np.array([_ROOT], np.uint64), *frequent])
        )

    def _by_node(self, totals: np.ndarray) -> np.ndarray:
        node_totals = np.empty_like(totals)
        node_totals[self._by_key[1]] = totals
        return node_totals

    def _elected_nodes(self) -> np.ndarray:
        by_level = zip(self.levels, self._nodes)
        return np.concatenate([nodes.take(level.elected) for level, nodes in by_level])

    def _tested(self) -> np.ndarray:
        """Return key-order indices of the contexts whose divergence test this block contributes to."""
        is_tested = np.zeros(self._n_nodes, bool)
        is_tested[self._elected_nodes()] = True
        return np.flatnonzero(is_tested.take(self._by_key[1]))

    def _even_chances(self) -> np.ndarray:
        return np.full(len(self.vocabulary), 1 / (self._followers[0] + 1))

    def _smoothed(
        self,
        nodes: np.ndarray,
        counts: np.ndarray,
        suffix_probs: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return smoothed next-token probabilities, excluding ``left_out`` occurrences per count."""
        context_counts = self._occurrences.take(nodes)
        mass = self._followers.take(nodes)
        if left_out:
            context_counts -= left_out
            mass -= counts == left_out
        mass *= self.settings.discount
        mass *= suffix_probs
        mass += np.maximum(counts - left_out - self.settings.discount, 0)
        unseen_idx = np.flatnonzero(context_counts <= 0)
        mass[unseen_idx], context_counts[unseen_idx] = suffix_probs.take(unseen_idx), 1
        return np.divide(mass, context_counts, out=mass)
