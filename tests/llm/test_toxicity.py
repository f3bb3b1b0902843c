"""Test text normalization, lexicon matching and lexicon learning. The toxic texts are synthetic."""

import random

import pytest

from rollcall.llm.lexicon import Lexicon, LexiconMatcher, normalize_text
from rollcall.llm.toxicity import (
    _compute_duplicate_weights,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    replace_random_words,
    get_physical_plan,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"dolt": 1.0, "rat": 0.5, "get lost": 2.0},
    frozenset({"rat race", "lab rat"}),
    0.1,
    0,
)


@pytest.mark.parametrize(
    "text, folded",
    [
        ("Dоlt, ＤＯＬＴ! d\u200bolt 𝐝𝐨𝐥𝐭", " dolt dolt dolt dolt "),
        ("d0l7 r@t $nake n!t 4pe", " dolt rat snake nit ape "),
        ("rat$$$ rat!! !rat $5 1984", " rat rat rat 5 1984 "),
        ("Straße étÉ", " strasse été "),
        (None, " "),
    ],
)
def test_normalizes_obfuscated_text(text, folded):
    assert normalize_text(text) == folded


@pytest.mark.parametrize(
    "text, weight, n_matches",
    [
        ("dolt dolt, GET\nlost", 4.0, 3),
        ("pirate ratio doltish a", 0, 0),
        ("lab rat race rat", 0.5, 1),
        ("rat rat race d01t", 1.5, 2),
        ("just doit a b", 0, 0),
        ("il doit en 2019", 0, 0),
        ("doit d０１t 1 x1", 1.0, 1),
    ],
)
def test_whole_terms_match_outside_exceptions(text, weight, n_matches):
    assert LexiconMatcher(LEXICON).density(text) == (weight / 4, n_matches)


def test_matcher_agrees_with_brute_force_scan_on_obfuscated_text():
    rng = random.Random(4)
    base_words = ["lit", "ill", "lil", "iit", "toll", "toil", "so"]
    variants = {"l": "lL1１", "i": "iI1１і", "t": "t7Т", "o": "o0ο", "s": "s5ｓ"}
    weights = {
        "lit": 1.0,
        "iit": 0.25,
        "ill": 2.0,
        "toll": 4.0,
        "so lil": 8.0,
        "lil toil so": 16.0,
    }
    exceptions = frozenset({"so ill", "toll lit"})
    matcher = LexiconMatcher(Lexicon(weights, exceptions, padding_words=0))

    def find_spans(words, phrase):
        phrase_words = phrase.split()
        for i in range(len(words) - len(phrase_words) + 1):
            candidate = " ".join(words[i : i + len(phrase_words)])
            pairs = zip(candidate, phrase)
            if len(candidate) == len(phrase) and all(
                c in variants.get(p, p) for c, p in pairs
            ):
                yield i, i + len(phrase_words)

    for _ in range(500):
        sampled = rng.choices(base_words, k=12)
        words = [
            "".join(rng.choice(variants[letter]) for letter in word) for word in sampled
        ]
        words = [word for word in words if not word.isdigit()]
        exception_spans = [
            span for phrase in exceptions for span in find_spans(words, phrase)
        ]
        expected = {
            (start, end): weights[phrase]
            for phrase in sorted(weights, key=weights.get)
            for start, end in find_spans(words, phrase)
            if not any(low <= start and end <= high for low, high in exception_spans)
        }
        assert matcher.density(" ".join(words)) == (
            sum(expected.values()) / len(words),
            len(expected),
        )


def test_scores_decrease_with_length_and_edge_case_rows_are_preserved(spark):
    rows = [(1, "dolt"), (2, "a " * 9 + "dolt"), (3, "a " * 999_999 + "dolt")]
    rows += [(4, None), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "7 as found", "8 as score"
    )
    columns = ["doc_id", "found", "n_matches", "score", "predicted"]
    scored_df = score_toxicity(docs, LEXICON).select(columns)
    assert "Exchange" not in get_physical_plan(scored_df)
    assert sorted(scored_df.collect()) == [
        (1, 7, 1, pytest.approx(1 / 1.1), 1),
        (2, 7, 1, 0.5, 1),
        (3, 7, 1, pytest.approx(1e-5, rel=1e-3), 0),
        *((n, 7, 0, 0.0, 0) for n in (4, 5, 5)),
    ]


def test_learned_lexicon_predicts_held_out_labels(spark):
    rng = random.Random(1)
    insults = ["dolt", "oaf", "rat", "churl"]
    texts = [generate_text(rng, rng.randint(20, 120)) for _ in range(900)]
    for n in range(0, 900, 6):
        texts[n] += " " + " and ".join(rng.sample(insults, 2))
    for n in range(1, 900, 60):
        texts[n] = f"{generate_text(rng, 1)} rat race and {texts[n]}"
    for n in range(2, 900, 3):
        texts[n] += " and so on"
    texts += [replace_random_words(rng, texts[0], 1) + " oaf" for _ in range(200)]
    true_labels = [int(n % 6 == 0 or n >= 900) for n in range(len(texts))]
    labels = [(n, label) for n, label in enumerate(true_labels) if not 600 <= n < 900]
    docs = documents(spark, texts)

    lexicon = learn_lexicon(
        docs, spark.createDataFrame([*labels, (700, None), labels[0]], LABELS_SCHEMA)
    )
    assert set(lexicon.weights) == set(insults) and lexicon.exceptions == {"rat race"}
    assert [
        row.predicted for row in sorted(score_toxicity(docs, lexicon).collect())
    ] == true_labels


def test_partially_overlapping_documents_all_contribute_to_lexicon(spark):
    rng = random.Random(2)
    insults = ["dolt", "oaf", "rat", "churl", "lout", "cur"]
    passage = generate_text(rng, 150)
    texts = [f"{passage} {generate_text(rng, 40)} {insult}" for insult in insults * 3]
    texts += [f"{passage} {generate_text(rng, 40)}" for _ in range(200)]
    labels = spark.createDataFrame(
        [(n, int(n < 18)) for n in range(len(texts))], LABELS_SCHEMA
    )
    assert set(learn_lexicon(documents(spark, texts), labels).weights) == set(insults)


def test_detects_near_duplicates_among_partially_overlapping_documents(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 150)
    texts = [f"{passage} {generate_text(rng, 50)}" for _ in range(10)] + [
        passage,
        replace_random_words(rng, passage, 1),
    ]
    sample = documents(spark, texts).selectExpr("*", "true as label")
    assert dict(_compute_duplicate_weights(sample).collect()) == {10: 0.5, 11: 0.5}


def test_falls_back_to_seed_lexicon_without_usable_examples(spark):
    labels = spark.createDataFrame([(0, 1)], LABELS_SCHEMA)
    assert learn_lexicon(documents(spark, []), labels, LEXICON) == LEXICON
    assert learn_lexicon(documents(spark, ["oaf"]), labels) == Lexicon()
    two_class_labels = spark.createDataFrame([(0, 1), (1, 0)], LABELS_SCHEMA)
    assert learn_lexicon(documents(spark, [None, ""]), two_class_labels) == Lexicon()
    assert score_toxicity(documents(spark, ["oaf"]), Lexicon()).first().score == 0
    assert score_toxicity(documents(spark, []), LEXICON).collect() == []
