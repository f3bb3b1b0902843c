"""Test text statistics against reference counts, and learned quality rules on held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from rollcall.llm.decision_lists import _grow_rule, learn_decision_list
from rollcall.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    text_statistics,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    get_physical_plan,
    generate_text,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeats),
    )


def test_statistics_match_reference_counts(spark):
    rng, alphabet = random.Random(1), [*"aab   \n\n#|😀\t\x0b\r\xa0\x85"]
    texts = [
        "".join(rng.choices(alphabet, k=size)) for size in [*range(200), 300_000]
    ] + [None]
    rows = (
        text_statistics(documents(spark, texts))
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
        .collect()
    )
    assert rows == [reference_counts(text or "") for text in texts]


def test_decision_list_learns_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(2)
    train, test = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def true_labels(features):
        return (features["a"] > 0.6) & (features["b"] <= 0.4) | (features["c"] > 0.9)

    rules = learn_decision_list(train, true_labels(train) ^ (rng.random(4000) < 0.03))
    predicted = np.any([rule.covers(test) for rule in rules], axis=0)
    assert (predicted == true_labels(test)).mean() > 0.98
    used_features = [
        sorted({cond.statistic for cond in rule.conditions}) for rule in rules[:2]
    ]
    assert sorted(used_features) == [["a", "b"], ["c"]]


@pytest.mark.parametrize("seed", range(10))
def test_grow_rule_maximizes_gain_at_each_step(seed):
    rng = np.random.default_rng(seed)
    statistics = {name: rng.integers(0, 12, 150).astype(float) for name in "abc"}
    targets = (statistics["a"] > 4) & (statistics["b"] < 7) ^ (rng.random(150) < 0.15)
    row_mask = np.ones(150, bool)
    splits = [
        values > threshold for values in statistics.values() for threshold in range(12)
    ]

    def gain(mask):
        covered = targets[row_mask & mask]
        return (
            covered.sum() * np.log(covered.mean() / targets[row_mask].mean())
            if covered.any()
            else 0
        )

    conditions = _grow_rule(statistics, targets, row_mask, max_conditions=4)
    assert len(conditions) > 1
    for condition in conditions:
        mask = condition.holds(statistics[condition.statistic])
        assert gain(mask) == pytest.approx(
            max(gain(side) for split in splits for side in (split, ~split))
        )
        row_mask = row_mask & mask


def test_learned_rules_reject_unseen_low_quality_text_and_keep_prose(spark):
    rng = random.Random(3)
    # Synthetic low-quality text: navigation menus, all caps and excessive symbols.
    corruptions = [
        lambda t: t.replace(" ", " | "),
        str.upper,
        lambda t: t.replace(" ", "$$$ "),
    ]
    texts = [generate_text(rng, rng.randint(60, 200)) for _ in range(240)]
    texts = [
        corruptions[n % 3](text) if n % 4 == 0 else text for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (0, 0),
        (1, 0),
        (200, None),
        (None, 0),
    ]
    docs = documents(spark, texts)
    rules = learn_quality_rules(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_labelled=100
    )
    result_df = apply_quality_rules(docs, rules)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_physical_plan(result_df.where("kept"))
    )
    assert [row.kept for row in sorted(result_df.collect())] == [
        n % 4 > 0 for n in range(240)
    ]
    assert {row.rejected_by for row in result_df.collect()} == {None, *map(str, rules)}


def test_learns_no_rules_for_text_rejected_by_base_rules(spark):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 80) if n % 2 else f"{generate_text(rng, 4)} " * 20
        for n in range(60)
    ]
    labels = spark.createDataFrame([(n, n % 2) for n in range(60)], LABELS_SCHEMA)
    assert learn_quality_rules(documents(spark, texts), labels) == []


def test_base_rules_handle_boundaries_edge_case_rows_and_column_collisions(spark):
    distinct = [f"w{n}" for n in range(50)]
    texts = [
        distinct,
        distinct[1:],
        ["x"] * 25 + distinct[:25],
        ["x"] * 26 + distinct[:25],
    ]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)] + [
        (4, None),
        (5, ""),
        (5, ""),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 words", "2 row", "3 KEPT"
    )
    result_df = apply_quality_rules(docs, []).orderBy("doc_id")
    assert result_df.select("words", "row", "base_failed", "kept").collect() == [
        (1, 2, n not in (0, 2), n in (0, 2)) for n, _ in rows
    ]


def test_learns_no_rules_from_empty_input_or_single_class_labels(spark):
    labels = spark.createDataFrame([(0, 0), (1, 0)], LABELS_SCHEMA)
    assert learn_quality_rules(documents(spark, []), labels) == []
    assert learn_quality_rules(documents(spark, ["a", "b c"]), labels) == []
    long_texts = [generate_text(random.Random(seed), 80) for seed in range(2)]
    assert learn_quality_rules(documents(spark, long_texts), labels) == []
    assert apply_quality_rules(documents(spark, []), []).collect() == []
