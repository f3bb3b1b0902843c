"""Helpers for generating small synthetic corpora and inspecting results."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = [consonant + vowel for consonant in "bdfgkmnprstvz" for vowel in "aeiou"]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random two- or three-syllable words. Separate texts rarely share a phrase."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1) + "x"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
