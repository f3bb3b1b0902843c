"""Logistic regression models that predict a lookup's outcome from the snapshot row alone."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    datediff,
    floor,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from rollcall.files.scratch import stage
from rollcall.files.versions import VersionedFolder
from rollcall.functions.dates import try_parse_date
from rollcall.functions.identifiers import get_nhs_number_error
from rollcall.layouts import SNAPSHOT_VALUES
from rollcall.operators.matching import (
    PATIENT_BATCH_KEYS,
    is_traced,
    get_last_snapshot_rows,
)
from rollcall.operators.responses import has_all_fields
from rollcall.settings import DEFAULTS, Settings

NUM_HASHED_FEATURES = 2**12
REGULARISATION = 0.003
MAX_ITERATIONS = 30
MAX_AGE = 110


@dataclass(frozen=True, eq=False)
class RiskTarget:
    """A binary prediction target, defined per patient and batch.

    Attributes:
        covers: predicate selecting the eligible rows among each patient's last snapshot rows.
        outcome: label expression aggregated over the patient's complete records; null if unknown.
        features: low-cardinality feature expressions derived from the snapshot row.
    """

    covers: Column
    outcome: Column
    features: Mapping[str, Column]

    def examples(self, snapshots: DataFrame, records: DataFrame) -> DataFrame:
        """Build the features and a ``label`` (1, 0 or null) for each eligible patient and batch."""
        labels = (
            records.filter(has_all_fields())
            .groupBy(*PATIENT_BATCH_KEYS)
            .agg(self.outcome.cast("bigint").alias("label"))
        )
        features = (feature.alias(name) for name, feature in self.features.items())
        patients = (
            get_last_snapshot_rows(snapshots)
            .filter(self.covers)
            .select(*PATIENT_BATCH_KEYS, *features)
        )
        return patients.join(labels, list(PATIENT_BATCH_KEYS), "left")

    def train(self, examples: DataFrame, model_store: VersionedFolder) -> None:
        """Fit a model on all labelled examples and publish it.

        Identical examples are aggregated into one weighted row, so the cost per iteration does not
        depend on the patient count. Unless both classes are present, the model predicts a constant.
        """
        labelled = examples.filter("label is not null")
        weighted = stage(labelled.groupBy("label", *self.features).count())
        if weighted.select("label").distinct().count() < 2:
            weighted = _build_smoothed_prior_data(weighted)
        hasher = FeatureHasher(
            inputCols=list(self.features),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            weightCol="count", regParam=REGULARISATION, maxIter=MAX_ITERATIONS
        )
        model = Pipeline(stages=[hasher, regression]).fit(weighted)
        with model_store.publish() as version:
            model.save(version.uri)

    def score(self, examples: DataFrame, model_store: VersionedFolder) -> DataFrame:
        """Score examples with the published model, returning each one's label and ``risk``."""
        scored = PipelineModel.load(model_store.current().path.uri).transform(examples)
        return scored.select(
            "patient_id", "label", vector_to_array("probability")[1].alias("risk")
        )


def trace_failure_risk(settings: Settings = DEFAULTS) -> RiskTarget:
    """Build the target for lookups where the service responds but cannot find the patient."""
    number_state = coalesce(get_nhs_number_error("nhs_no"), lit("sound"))
    birth_date_state = _classify_value("birth_date", settings.filler_birth_date)
    postcode_state = _classify_value("postcode", settings.filler_postcode)
    features = {
        "number_state": number_state,
        "birth_date_state": birth_date_state,
        "postcode_state": postcode_state,
        # Interaction feature: the other fields matter mostly when the NHS number is unusable.
        "joint_state": concat_ws("/", number_state, birth_date_state, postcode_state),
        "gender": col("gender"),
        "hospital": col("hospital"),
        **_null_indicators(),
    }
    return RiskTarget(
        covers=lit(True), outcome=~bool_or(is_traced()), features=features
    )


def unrecorded_death_risk(settings: Settings = DEFAULTS) -> RiskTarget:
    """Build the target for deaths among patients recorded as alive in the registry."""
    birth_date = try_parse_date(nullif("birth_date", lit(settings.filler_birth_date)))
    years = floor(datediff("batch_date", birth_date) / 365.25)
    age = when(years.between(0, MAX_AGE), years)
    features = {
        "age": age,
        "age_unknown": age.isNull(),
        "gender": col("gender"),
        "hospital": col("hospital"),
        **_null_indicators(),
    }
    has_died = bool_or(when(is_traced(), isnotnull("traced_death_date")))
    return RiskTarget(covers=isnull("death_date"), outcome=has_died, features=features)


def _build_smoothed_prior_data(weighted: DataFrame) -> DataFrame:
    """Null out the features and add one pseudo-count per class (Laplace smoothing)."""
    pseudo_counts = weighted.sparkSession.range(2).selectExpr(
        "id as label", "1L as count"
    )
    labels = weighted.select("label", "count").unionByName(pseudo_counts)
    return labels.unionByName(weighted.limit(0), allowMissingColumns=True)


def _classify_value(column: str, placeholder: str) -> Column:
    value = col(column)
    return (
        when(value.isNull(), "blank")
        .when(value == placeholder, "filler")
        .otherwise("set")
    )


def _null_indicators() -> dict[str, Column]:
    return {f"{column}_is_blank": isnull(column) for column in SNAPSHOT_VALUES}
