"""Unsupervised estimation of per-field match weights for record linkage.

Implements the Fellegi-Sunter model (1969), fitted by expectation-maximisation (EM). Each pair is
represented by its *agreement pattern*: the agreement level of each field. Spark counts the patterns
in one pass. Their number is bounded by the fields rather than the data size (729 for six fields
that agree, disagree or are unknown), so the EM iterations need no further scans.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, get, lit

from rollcall.files.scratch import stage
from rollcall.layouts import RESPONSE_ORDER
from rollcall.operators.findings import MISSING, get_category_rules
from rollcall.operators.matching import field_agrees

MATCH_FIELDS = ("nhs_no", "first_name", "last_name", "birth_date", "gender", "postcode")
EM_ITERATIONS = 20

# Clamp probabilities away from 0 and 1 so that no single field can override all the others.
_EPSILON = 1e-6
_UNKNOWN_LEVEL = -1


@dataclass(frozen=True)
class AgreementPatterns:
    """Distinct agreement patterns, with the per-field levels and pair count of each."""

    levels: Mapping[str, np.ndarray]
    pairs: np.ndarray

    @classmethod
    def count(cls, pairs: DataFrame, fields: Sequence[str]) -> AgreementPatterns:
        """Count pairs per pattern. Fields hold a 0-based level, or null if a value is missing."""
        pattern_counts = pairs.groupBy(*fields).count().fillna(_UNKNOWN_LEVEL)
        rows = sorted(map(tuple, pattern_counts.collect()))
        table = np.array(rows, dtype=np.int64).reshape(-1, len(fields) + 1)
        return cls(dict(zip(fields, table.T)), table[:, -1])

    def known(self, field: str) -> np.ndarray:
        """Return a boolean mask of the patterns with a known level for ``field``."""
        return self.levels[field] != _UNKNOWN_LEVEL


@dataclass(frozen=True)
class MatchModel:
    """The match prior and the probability of each level among matches (m) and non-matches (u)."""

    match_share: float
    m: Mapping[str, Sequence[float]]
    u: Mapping[str, Sequence[float]]

    def fit(
        self, patterns: AgreementPatterns, iterations: int = EM_ITERATIONS
    ) -> MatchModel:
        """Run EM starting from this model. Parameters with no observations are left unchanged."""
        model = self
        for _ in range(iterations if patterns.pairs.size else 0):
            model = model._improved(patterns)
        return model

    @property
    def prior_weight(self) -> float:
        """The prior log odds that a pair matches."""
        return log_odds(self.match_share)

    def weights(self, field: str) -> list[float]:
        """Return the match weight, ``log(m / u)``, for each level of ``field``."""
        return np.log(np.divide(self.m[field], self.u[field])).tolist()

    def monotone(self) -> MatchModel:
        """Return a copy with weights capped so that no level outweighs a higher agreement level."""
        ratios = {field: np.divide(self.m[field], self.u[field]) for field in self.m}
        capped = {
            field: np.minimum.accumulate(ratio[::-1])[::-1]
            for field, ratio in ratios.items()
        }
        return replace(
            self, m={field: capped[field] * self.u[field] for field in self.m}
        )

    def match_probability(self) -> Column:
        """Compute a pair's match probability from its agreement level columns."""
        total_weight = lit(self.prior_weight)
        for field in self.m:
            total_weight += coalesce(get(lit(self.weights(field)), field), lit(0.0))
        return 1 / (1 + exp(-total_weight))

    def _improved(self, patterns: AgreementPatterns) -> MatchModel:
        joint_match = self.match_share * _likelihood(self.m, patterns)
        joint_non_match = (1 - self.match_share) * _likelihood(self.u, patterns)
        expected_matches = (
            patterns.pairs * joint_match / (joint_match + joint_non_match)
        )
        expected_non_matches = (
            patterns.pairs * joint_non_match / (joint_match + joint_non_match)
        )
        return MatchModel(
            float(_clamp(expected_matches.sum() / patterns.pairs.sum())),
            _estimate_level_probabilities(expected_matches, patterns, self.m),
            _estimate_level_probabilities(expected_non_matches, patterns, self.u),
        )


def log_odds(probability: float) -> float:
    """Convert a match probability to log odds, the equivalent total match weight."""
    return math.log(probability / (1 - probability))


def estimate_response_quality(matched: DataFrame) -> DataFrame:
    """Estimate the service's correct-match rate and each field's m and u probabilities."""
    patterns, model = _fit_response_model(matched.withColumns(_agreement_columns()))
    estimates = [
        {
            "field": field,
            "compared": int(patterns.pairs[patterns.known(field)].sum()),
            "agreed": int(patterns.pairs[patterns.levels[field] == 1].sum()),
            "m_probability": float(model.m[field][1]),
            "u_probability": float(model.u[field][1]),
            "match_share": model.match_share,
        }
        for field in MATCH_FIELDS
    ]
    return matched.sparkSession.createDataFrame(pa.Table.from_pylist(estimates))


def find_suspect_responses(matched: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return responses whose probability of matching the right person is below ``threshold``.

    ``reports_death`` flags the high-risk cases, which would record someone else's death against
    the patient.
    """
    (missing_death_rule,) = get_category_rules("death_date", MISSING)
    output_columns = ["batch_date", *RESPONSE_ORDER, "patient_id", "reports_death"]
    flagged = matched.withColumn("reports_death", missing_death_rule.fires)
    comparisons = stage(
        flagged.withColumns(_agreement_columns()).select(*output_columns, *MATCH_FIELDS)
    )
    _, model = _fit_response_model(comparisons)
    scored = comparisons.select(
        *output_columns, model.match_probability().alias("match_probability")
    )
    return scored.filter(col("match_probability") < threshold)


def _agreement_columns() -> dict[str, Column]:
    return {field: field_agrees(field).cast("int") for field in MATCH_FIELDS}


def _fit_response_model(comparisons: DataFrame) -> tuple[AgreementPatterns, MatchModel]:
    patterns = AgreementPatterns.count(
        comparisons.dropna(how="all", subset=MATCH_FIELDS), MATCH_FIELDS
    )
    initial_model = MatchModel(
        match_share=0.9,
        m=dict.fromkeys(MATCH_FIELDS, (0.1, 0.9)),
        u=dict.fromkeys(MATCH_FIELDS, (0.9, 0.1)),
    )
    return patterns, initial_model.fit(patterns)


def _likelihood(
    probabilities: Mapping[str, Sequence[float]], patterns: AgreementPatterns
) -> np.ndarray:
    field_likelihoods = [
        np.where(
            patterns.known(field), np.take(level_probs, patterns.levels[field]), 1.0
        )
        for field, level_probs in probabilities.items()
    ]
    return np.prod(field_likelihoods, axis=0)


def _estimate_level_probabilities(
    weights: np.ndarray,
    patterns: AgreementPatterns,
    previous: Mapping[str, Sequence[float]],
) -> dict[str, Sequence[float]]:
    probabilities = {}
    for field, previous_probs in previous.items():
        is_known = patterns.known(field)
        totals = np.bincount(
            patterns.levels[field][is_known],
            weights[is_known],
            minlength=len(previous_probs),
        )
        probabilities[field] = (
            _clamp(totals / totals.sum()) if totals.sum() > 0 else previous_probs
        )
    return probabilities


def _clamp(probabilities: np.ndarray) -> np.ndarray:
    return np.clip(probabilities, _EPSILON, 1 - _EPSILON)
