"""Score documents for toxicity with a weighted lexicon, and learn a lexicon from labels."""

from collections.abc import Callable, Iterator
from dataclasses import replace
from fractions import Fraction
from functools import lru_cache
from itertools import chain
from math import exp, lgamma, log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    struct,
)

from rollcall.llm.arrays import split_batches, mix, slice_texts_by_size
from rollcall.llm.corpus import (
    sample_labelled_docs,
    stage_and_clean_shuffle,
    unnest_row,
)
from rollcall.llm.lexicon import Lexicon, LexiconMatcher, normalize_text
from rollcall.llm.words import NOT_ALPHANUMERIC, split_words
from rollcall.operators.graphs import connected_components

# Maximum training sample size. This also bounds the size of the lexicon and of every broadcast.
MAX_LABELLED_DOCS = 50_000

# A term must occur in at least this many toxic documents, with at least this precision.
_MIN_TOXIC_DOCS = 2
_MIN_PRECISION = 0.7
_MIN_WEIGHT = 0.5
# An exception must occur in at least this many non-toxic documents, and in no toxic ones.
_MIN_NON_TOXIC_DOCS = 3
# MinHashes per LSH band. Texts that match on a whole band are near-duplicate candidates.
_LSH_BAND_SIZES = (4, 4, 8, 8, 16)
# Salting spreads the comparisons against a single text over up to this many tasks.
_DEDUP_SALT_BUCKETS = 1024
# Minimum Jaccard similarity between the word sets of two near-duplicates.
_NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``n_matches``, ``density``, ``score`` and ``predicted``, computed over the full ``text``.

    The score is ``density / (density + threshold)``, and ``predicted`` is 1 when it is at least
    0.5. A null or empty text scores 0. All rows are preserved, including duplicates, and existing
    columns are kept unless an output column has the same name. Runtime is linear in text length,
    and an empty input gives an empty result.
    """

    def compute_densities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        result_type = pa.struct([("density", pa.float64()), ("n_matches", pa.int64())])
        for texts in batches:
            for part in slice_texts_by_size(texts):
                yield pa.array(
                    map(matcher.density, texts[part].to_pylist()), result_type
                )

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for every use of the result.
    density_udf = arrow_udf(
        compute_densities, "density double, n_matches bigint"
    ).asNondeterministic()
    rows = docs.select(struct("*").alias("row"), density_udf("text").alias("found"))
    score = col("found.density") / (col("found.density") + lexicon.threshold)
    match_columns = {name: col("found")[name] for name in ("n_matches", "density")}
    return unnest_row(
        rows, match_columns | {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    max_labelled: int = MAX_LABELLED_DOCS,
) -> Lexicon:
    """Extend ``seed`` with terms and exceptions learned from a sample of the ``toxic`` labels.

    The sample has at most ``max_labelled`` documents, and every term and exception that it supports
    is learned. Each cluster of near-duplicates in the sample is weighted as one document.

    The threshold is chosen to minimize classification errors on that sample. Null and conflicting
    labels are ignored. If the sample doesn't contain both classes, the seed is returned
    unchanged.
    """
    sample = stage_and_clean_shuffle(
        sample_labelled_docs(docs, labels, "toxic", max_labelled)
    )
    if sample.select("label").distinct().count() < 2:
        return seed
    sample = sample.join(
        broadcast(_compute_duplicate_weights(sample)), "doc_id", "left"
    ).fillna(1, ["share"])
    lexicon = replace(seed, weights={**_learn_weights(sample), **seed.weights})
    lexicon = replace(
        lexicon, exceptions=seed.exceptions | _learn_exceptions(sample, lexicon)
    )
    scored = score_toxicity(sample, lexicon).filter("density > 0")
    threshold = _find_best_threshold(
        scored.select("density", "label", "share").collect()
    )
    return replace(lexicon, threshold=threshold or seed.threshold)


def _compute_duplicate_weights(sample: DataFrame) -> DataFrame:
    """Assign each member of a near-duplicate cluster a weight (``share``) of 1 / cluster size.

    Without this, rare words in a heavily duplicated toxic text would be learned as toxic terms.
    In each band, a text is compared only with the lowest-id text with the same label and hash.
    """
    texts = sample.select("doc_id", "label", "text")
    bands = stage_and_clean_shuffle(
        texts.mapInArrow(
            _compute_band_hashes, "doc_id bigint, label boolean, band bigint"
        )
    )
    representatives = bands.groupBy("label", "band").agg(
        expr("if(count(*) > 1, min(doc_id), null) as first")
    )
    candidates = bands.join(
        broadcast(representatives.dropna()), ["label", "band"]
    ).filter("doc_id > first")
    salt = f"pmod(xxhash64(doc_id), {_DEDUP_SALT_BUCKETS}) as salt"
    pairs = stage_and_clean_shuffle(
        candidates.selectExpr("doc_id", "first", salt).distinct()
    )
    originals = texts.selectExpr("doc_id as first", "text as original")
    originals = originals.join(broadcast(pairs.drop("doc_id").distinct()), "first")
    text_pairs = texts.join(broadcast(pairs), "doc_id").join(
        originals, ["first", "salt"]
    )
    members = connected_components(
        stage_and_clean_shuffle(
            text_pairs.mapInArrow(_find_near_duplicates, "a bigint, b bigint")
        )
    )
    cluster_weights = members.groupBy("component").agg((1 / count("*")).alias("share"))
    doc_weights = members.join(broadcast(cluster_weights), "component").selectExpr(
        "node as doc_id", "share"
    )
    return stage_and_clean_shuffle(doc_weights)


def _compute_band_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one hash per LSH band from the MinHashes of each text's words."""
    multipliers = mix(
        np.arange(1, sum(_LSH_BAND_SIZES) + 1, dtype=np.uint64)
    ) | np.uint64(1)
    for chunk in split_batches(batches):
        words = split_words(chunk["text"], NOT_ALPHANUMERIC)
        hashes, has_words = words.hashes(), np.diff(words.bounds) > 0
        rows, doc_starts = (
            chunk.drop_columns("text").filter(has_words),
            words.bounds[:-1][has_words],
        )
        for band in np.split(multipliers, np.cumsum(_LSH_BAND_SIZES)[:-1]):
            band_hashes = sum(
                np.minimum.reduceat(hashes * multiplier, doc_starts)
                for multiplier in band
            )
            yield rows.append_column("band", band_hashes.view(np.int64))


def _find_near_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit an edge for each candidate pair whose normalized words meet the Jaccard threshold."""
    get_word_set = lru_cache(4)(lambda text: frozenset(normalize_text(text).split()))

    def is_near_duplicate(text: pa.Scalar, original: pa.Scalar) -> bool:
        words = get_word_set(text.as_py())
        original_words = get_word_set(original.as_py())
        return len(words & original_words) >= _NEAR_DUPLICATE_THRESHOLD * len(
            words | original_words
        )

    for batch in batches:
        verified = pa.array(
            map(is_near_duplicate, batch["text"], batch["original"]), pa.bool_()
        )
        yield batch.select(["doc_id", "first"]).filter(verified).rename_columns(
            ["a", "b"]
        )


def _compute_document_frequencies(
    sample: DataFrame, extract_phrases: Callable[[str], set[str]]
) -> DataFrame:
    """Count the documents (``n``) and toxic documents (``toxic``) containing each ``phrase``.

    Documents are weighted by ``share``, and the sums are rounded.
    """

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            phrases = pa.array(
                map(extract_phrases, chunk["text"].to_pylist()), pa.list_(pa.string())
            )
            parent_rows = chunk.drop_columns("text").take(
                pc.list_parent_indices(phrases)
            )
            exploded = pa.table(parent_rows.append_column("phrase", phrases.flatten()))
            by_phrase = exploded.group_by("phrase", use_threads=False)
            counts = by_phrase.aggregate([("share", "sum"), ("toxic", "sum")])
            yield from counts.rename_columns(["phrase", "n", "toxic"]).to_batches()

    rows = sample.selectExpr("share", "if(label, share, 0) as toxic", "text")
    partial_counts = rows.mapInArrow(
        count_phrases, "phrase string, n double, toxic double"
    )
    # Round twice so that floating-point summation order can't change how an exact .5 is rounded.
    sums = (
        expr(f"bigint(round(round(sum({name}), 6))) as {name}")
        for name in ("n", "toxic")
    )
    return partial_counts.groupBy("phrase").agg(*sums).filter("n > 0")


def _learn_weights(sample: DataFrame) -> dict[str, float]:
    """Weight each word by its precision times the probability that it is not a false discovery.

    Among many rare words, some occur only in toxic documents by chance. A binomial model estimates
    how many of the words with the same counts did so, plus two standard deviations as a margin.
    """
    frequencies = stage_and_clean_shuffle(
        _compute_document_frequencies(
            sample, lambda text: set(normalize_text(text).split())
        )
    )
    n_words_by_frequency = dict(frequencies.groupBy("n").count().collect())
    base_rate = frequencies.selectExpr("(sum(toxic) + 1) / (sum(n) + 2)").first()[0]
    candidates = frequencies.filter(
        f"toxic >= {_MIN_TOXIC_DOCS} and toxic >= {_MIN_PRECISION} * n"
    )
    weights = {}
    for n, toxic, observed in candidates.groupBy("n", "toxic").count().collect():
        expected = n_words_by_frequency[n] * _binomial_pmf(toxic, n, base_rate)
        weights[n, toxic] = toxic / n * (1 - (expected + 2 * sqrt(expected)) / observed)
    significant_keys = [
        f"{n}/{toxic}"
        for (n, toxic), weight in weights.items()
        if weight >= _MIN_WEIGHT
    ]
    terms = candidates.filter(concat_ws("/", "n", "toxic").isin(significant_keys))
    return {word: weights[n, toxic] for word, n, toxic in terms.collect()}


def _binomial_pmf(successes: int, trials: int, p: float) -> float:
    log_coefficient = (
        lgamma(trials + 1) - lgamma(successes + 1) - lgamma(trials - successes + 1)
    )
    return exp(log_coefficient + successes * log(p) + (trials - successes) * log(1 - p))


def _learn_exceptions(sample: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Find phrases of a term plus an adjacent word that occur only in non-toxic documents."""
    matcher = LexiconMatcher(lexicon)

    def extract_context_phrases(text: str) -> set[str]:
        normalized, matches = matcher.matches(text)
        left_contexts = (
            normalized[normalized.rindex(" ", 0, start) : end]
            for start, end, _ in matches
            if start
        )
        right_contexts = (
            normalized[start : normalized.index(" ", end)]
            for start, end, _ in matches
            if end < len(normalized)
        )
        return {phrase.strip() for phrase in chain(left_contexts, right_contexts)}

    non_toxic_phrases = _compute_document_frequencies(
        sample, extract_context_phrases
    ).filter(f"toxic = 0 and n >= {_MIN_NON_TOXIC_DOCS}")
    return frozenset(row.phrase for row in non_toxic_phrases.collect())


def _find_best_threshold(scored: list[tuple[float, bool, float]]) -> float | None:
    """Return the density midpoint that best separates the labels, or None if nothing matched."""
    if not scored:
        return None
    densities, labels, weights = np.array(scored, float).T
    distinct_densities, density_indices = np.unique(densities, return_inverse=True)
    threshold_gains = np.cumsum(
        np.bincount(density_indices, (2 * labels - 1) * weights)[::-1]
    )[::-1]
    best_index = threshold_gains.argmax()
    return float(np.append(0, distinct_densities)[best_index : best_index + 2].mean())
