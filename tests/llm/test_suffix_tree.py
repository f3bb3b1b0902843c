"""Test suffix-tree scores against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit

from rollcall.llm.suffix_tree import TreeSettings, score_with_suffix_tree
from tests.llm.support import DOCUMENTS_SCHEMA, documents

END = None


class ReferenceSuffixTree:
    def __init__(self, texts: list[str | None], settings: TreeSettings):
        self.settings = settings
        self.counts = defaultdict(Counter)
        events = Counter(event for text in texts for event in self.events(text))
        for (contexts, token), n in events.items():
            for context in contexts:
                self.counts[context][token] += n
        self.even = 1 / (len(self.counts[()]) + 1)
        gains = Counter()
        for (contexts, token), n in events.items():
            backoff_prob = self.even
            for context in contexts:
                prob = self.smoothed(
                    self.counts[context] - Counter([token]), token, backoff_prob
                )
                gains[context] += n * math.log(prob / backoff_prob)
                backoff_prob = prob
        min_count = settings.min_count
        self.retained = {()}
        for context, gain in gains.items():
            if (
                n := self.counts[context].total()
            ) >= min_count and gain >= settings.min_divergence * n:
                self.retained.update(context[start:] for start in range(len(context)))

    def events(self, text: str | None):
        tokens = (END, *(text or "").encode().lower().split(), END)
        for i in range(1, len(tokens)):
            depths = range(min(i, self.settings.max_depth) + 1)
            yield tuple(tokens[i - depth : i] for depth in depths), tokens[i]

    def smoothed(self, counts: Counter, token, backoff_prob: float) -> float:
        discount = self.settings.discount
        mass = max(counts[token] - discount, 0) + discount * len(counts) * backoff_prob
        return mass / counts.total() if counts else backoff_prob

    def chance(self, contexts, token) -> float:
        prob = self.even
        for context in contexts:
            if context in self.retained:
                prob = self.smoothed(self.counts[context], token, prob)
        return prob

    def scores(self, text: str | None) -> tuple:
        events = list(self.events(text))
        unigrams = self.counts[()]
        counts = [unigrams[token] for _, token in events]
        total = unigrams.total()
        return (
            len(events),
            sum(n > 0 for n in counts),
            total,
            sum(
                math.log10((n + 0.1) / (total + 0.1 * (len(unigrams) + 1)))
                for n in counts
            ),
            sum(math.log10(self.chance(*event)) for event in events),
        )


def generate_phrases(rng: random.Random, n_phrases: int) -> str:
    phrases = [
        "a",
        "b",
        "É",
        "é",
        "new york city",
        "NEW deal",
        "old york\tminster",
        "a b a",
    ]
    return " ".join(rng.choices(phrases, k=n_phrases)) + f" rare{rng.randrange(60)}"


@pytest.mark.parametrize(
    "settings", [TreeSettings(max_depth=3, min_count=55), TreeSettings()]
)
def test_scores_match_reference_tree(spark, settings):
    rng = random.Random(1)
    texts = [
        None,
        "",
        generate_phrases(rng, 5000),
        *(generate_phrases(rng, rng.randint(0, 30)) for _ in range(200)),
    ]
    reference = ReferenceSuffixTree(
        [text for n, text in enumerate(texts) if n % 10], settings
    )
    assert (b"old", b"york") in reference.retained and (
        b"b",
        b"city",
    ) not in reference.retained
    contexts = ((), (b"york",), (b"old", b"york"))
    symbols = [*reference.counts[()], b"unseen"]
    assert sum(reference.chance(contexts, token) for token in symbols) == pytest.approx(
        1
    )

    docs = documents(spark, texts)
    is_training = expr("doc_id % 10 > 0")
    rows = sorted(score_with_suffix_tree(docs, is_training, settings, 5000).collect())
    assert [row[:2] for row in rows] == [(n, n % 10 == 0) for n in range(len(texts))]
    for row, text in zip(rows, texts):
        assert row[2:7] == pytest.approx(reference.scores(text))
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )


@pytest.mark.parametrize("max_depth", [0, 1, 7])
def test_scores_match_reference_across_depths_with_singleton_contexts(spark, max_depth):
    rng = random.Random(2)
    settings = TreeSettings(max_depth, min_count=1)
    texts = [
        "",
        None,
        "a b b a",
        "b a a b",
        *(generate_phrases(rng, 12) for _ in range(40)),
    ]
    reference = ReferenceSuffixTree(texts[:-5], settings)
    docs = documents(spark, texts)
    is_training = col("doc_id") < len(texts) - 5
    rows = sorted(score_with_suffix_tree(docs, is_training, settings, 2000).collect())
    for row, text in zip(rows, texts, strict=True):
        assert row[2:7] == pytest.approx(reference.scores(text))


def test_retains_rare_context_regardless_of_corpus_size(spark):
    rare = ["p one two three four left"] * 5 + ["q one two three four right"] * 5
    texts = [rare[0], *rare, *["too few times"] * 4, *["a b " * 1000] * 60]
    reference = ReferenceSuffixTree(texts[1:], TreeSettings())
    assert tuple(b"p one two three four".split()) in reference.retained
    assert (b"too",) not in reference.retained

    docs = documents(spark, texts)
    is_training = col("doc_id") > 0
    rows = sorted(
        score_with_suffix_tree(docs, is_training, block_bytes=20_000).collect()
    )
    for row, text in zip(rows, texts, strict=True):
        assert row[2:7] == pytest.approx(reference.scores(text))
        used = [
            reference.retained.intersection(contexts)
            for contexts, _ in reference.events(text)
        ]
        assert row.mean_context == pytest.approx(
            sum(max(map(len, u)) for u in used) / len(used)
        )


def test_counts_duplicate_rows_and_ignores_extra_columns(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a c")]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "0 block", "'x' training"
    )
    scored = score_with_suffix_tree(docs, col("doc_id") > 0).orderBy("doc_id").collect()
    assert [row[:5] for row in scored] == [
        (None, True, 3, 2, 6),
        *[(1, False, 3, 3, 6)] * 2,
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_with_suffix_tree(documents(spark, ["a b"]), lit(False))
    assert untrained_df.collect() == [(0, True, 3, 0, 0, 0.0, 0.0, 0.0)]
    assert score_with_suffix_tree(documents(spark, []), lit(True)).collect() == []
