"""Filter low-quality documents with interpretable rules: two fixed rules, then learned ones.

Statistics and rules are built-in, row-level column expressions, so applying them does not require
a shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    expr,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    xxhash64,
)

from rollcall.llm.corpus import sample_labelled_docs, text_or_empty, unnest_row
from rollcall.llm.decision_lists import (
    Condition,
    Rule,
    compile_decision_list,
    learn_decision_list,
)

# Maximum number of labelled documents whose statistics are collected to the driver for training.
MAX_LABELLED_DOCS = 20_000

BASE_RULES = (
    Rule((Condition("n_words", False, 49),)),
    Rule((Condition("repeat_share", True, 0.5),)),
)

# Features available to rules besides the word count. A ratio with a zero denominator is 0.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}
_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_punctuation": r"\p{P}",
}
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sorting makes identical word trigrams adjacent; each keeps its start position.
_SORTED_TRIGRAMS_SQL = """
    sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> struct(concat_ws(' ', word, words[i + 1], words[i + 2]) as phrase, i as start)
    ))
"""
_REPEAT_WORDS_SQL = """
    size(array_distinct(flatten(transform(
        filter(windows, (w, i) ->
            w.phrase = get(windows, i - 1).phrase or w.phrase = get(windows, i + 1).phrase
        ),
        w -> array(w.start, w.start + 1, w.start + 2)
    ))))
"""


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add count and ratio columns computed over each full ``text``.

    Words are split on ASCII whitespace, and blank lines are not counted. ``word_chars`` counts the
    code points in words, ``n_dup_lines`` the lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by a repeated trigram. All statistics are 0 for a null or
    empty text. All rows are returned. Other columns are preserved unless they share a name with an
    added column.
    """
    tokenized = docs.select(text_or_empty(), struct("*").alias("row")).select(
        "*",
        regexp_extract_all("text", lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(_REPEAT_WORDS_SQL),
        **{
            name: regexp_count("text", lit(pattern))
            for name, pattern in _CHARACTER_CLASSES.items()
        },
    }
    counts_struct = struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    # The inline generator blocks predicate pushdown, which would recompute a count for every use.
    with_trigrams = tokenized.withColumn("windows", expr(_SORTED_TRIGRAMS_SQL))
    with_counts = with_trigrams.select("row", inline(array(counts_struct)))
    ratios = {
        name: expr(f"{numerator} / greatest({denominator}, 1)")
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return unnest_row(with_counts, {name: col(name) for name in counts} | ratios)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED_DOCS
) -> list[Rule]:
    """Learn rules from a labelled sample to reject documents whose ``quality`` label is 0.

    The rules apply after ``BASE_RULES``, so they are trained only on documents that pass those.
    Null and conflicting labels are ignored. Returns no rules unless both classes are present.
    """
    feature_names = ["n_words", *_RATIOS]
    sample = text_statistics(
        sample_labelled_docs(docs, labels, "quality", max_labelled)
    )
    training_docs = sample.filter(compile_decision_list(BASE_RULES).isNull())
    rows = sorted(
        training_docs.select(xxhash64("doc_id"), "label", *feature_names).collect()
    )
    features = {
        name: np.array([row[name] for row in rows], float) for name in feature_names
    }
    return learn_decision_list(
        features, np.array([not row.label for row in rows], bool)
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run ``text_statistics``, then evaluate ``BASE_RULES`` followed by ``rules``.

    ``base_failed`` flags texts with fewer than 50 words, including null and empty ones, and texts
    with more than half of their words in repeated trigrams. ``rejected_by`` is the first matching
    rule, and ``kept`` is true if no rule matches. A value equal to a threshold does not exceed it.
    """
    matched_rule = compile_decision_list([*BASE_RULES, *rules])
    return text_statistics(docs).withColumns(
        {
            "base_failed": compile_decision_list(BASE_RULES).isNotNull(),
            "kept": matched_rule.isNull(),
            "rejected_by": matched_rule,
        }
    )
