"""Data quality metrics by batch, hospital and field.

Distinct patient counts use a two-stage aggregation, first per patient and then per group, so a
large batch or hospital does not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, expr, inline, lag

from rollcall.layouts import COMPARED_FIELDS
from rollcall.operators.findings import CATEGORIES, has_discrepancy, standard_rules
from rollcall.operators.matching import PATIENT_BATCH_KEYS, field_agrees
from rollcall.operators.ordering import first_per_key


def compute_finding_rates(matched: DataFrame) -> DataFrame:
    """Compute affected patients per 1,000 with a response, by batch and rule.

    Each row also includes the previous batch's rate.
    """
    rules = {f"{rule.category}_{rule.kind}": rule for rule in standard_rules()}
    patient_counts = matched.groupBy(*PATIENT_BATCH_KEYS).agg(
        *(count_if(rule.fires).alias(column) for column, rule in rules.items())
    )
    metrics_sql = ", ".join(
        f"struct('{rule.category}' as category, '{rule.kind}' as kind, "
        f"sum({column}) as findings, count_if({column} > 0) as patients, count(*) as answered)"
        for column, rule in rules.items()
    )
    rates = (
        patient_counts.groupBy("batch_date")
        .agg(expr(f"array({metrics_sql}) as tallies"))
        .select("batch_date", inline("tallies"))
        .withColumn("per_thousand", expr("1000 * patients / answered"))
    )
    rule_window = Window.partitionBy("category", "kind").orderBy("batch_date")
    return rates.withColumn(
        "previous_per_thousand", lag("per_thousand").over(rule_window)
    )


def compute_hospital_scores(matched: DataFrame) -> DataFrame:
    """Compute each batch's patient discrepancy rate by hospital and category, with totals."""
    patient_counts = matched.groupBy(*PATIENT_BATCH_KEYS, "hospital").agg(
        *(
            count_if(has_discrepancy(category)).alias(category)
            for category in CATEGORIES
        )
    )
    count_exprs = {f"'{name}'": name for name in CATEGORIES} | {
        "string(null)": " + ".join(CATEGORIES)
    }
    metrics_sql = ", ".join(
        f"struct({category} as category, count(*) as answered, "
        f"sum({count_expr}) as findings, count_if({count_expr} > 0) as flagged)"
        for category, count_expr in count_exprs.items()
    )
    hospital_counts = (
        patient_counts.groupBy("batch_date", "hospital")
        .agg(expr(f"array({metrics_sql}) as tallies"))
        .select("batch_date", "hospital", inline("tallies"))
    )
    # Each patient has one hospital per batch, so hospital counts sum to the batch total.
    level = expr(
        "if(grouping(hospital) = 0, "
        "if(category is null, 'hospital', 'hospital_category'), "
        "if(category is null, 'all', 'category')) as level"
    )
    keys = ["batch_date", "category", "hospital"]
    metrics = ["answered", "findings", "flagged"]
    scores = hospital_counts.groupingSets([keys, keys[:2]], *keys).agg(
        level, *(F.sum(name).alias(name) for name in metrics)
    )
    return scores.selectExpr(
        "batch_date",
        "level",
        "hospital",
        "category",
        *metrics,
        "flagged / answered as flagged_share",
    )


def compute_field_agreement(matched: DataFrame) -> DataFrame:
    """Count missing, matching and differing registry/traced values by batch, code and field."""

    def build_field_counts(field: str) -> Column:
        has_registry = f"isnotnull({field})"
        has_traced = f"isnotnull(traced_{field})"
        return expr(
            f"struct('{field}' as field, "
            f"count_if(not {has_registry} and not {has_traced}) as both_blank, "
            f"count_if({has_registry} and not {has_traced}) as registry_only, "
            f"count_if(not {has_registry} and {has_traced}) as traced_only, "
            f"count_if({field}_agrees) as agree, "
            f"count_if(not {field}_agrees) as disagree)"
        )

    return (
        matched.withColumns(
            {f"{field}_agrees": field_agrees(field) for field in COMPARED_FIELDS}
        )
        .groupBy("batch_date", "trace_code")
        .agg(array(*map(build_field_counts, COMPARED_FIELDS)).alias("tallies"))
        .select("batch_date", "trace_code", inline("tallies"))
    )


def compute_death_notification_lags(changes: DataFrame) -> DataFrame:
    """Compute exact per-hospital percentiles of days from a death to the first batch reporting it.

    Imputed dates and deaths dated after their batch are excluded because they would distort the
    result. Percentiles are computed from a histogram with one row per lag in days.
    """
    first_notifications = first_per_key(changes, ["patient_id"], ["batch_date"])
    histogram = (
        first_notifications.withColumn(
            "days", expr("bigint(datediff(batch_date, date_of_death))")
        )
        .filter("filled is null and days >= 0")
        .groupBy("hospital", "days")
        .count()
    )
    hospital_window = Window.partitionBy("hospital")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(hospital_window.orderBy("days")),
            "total": F.sum("count").over(hospital_window),
        }
    )
    return cumulative.groupBy("hospital").agg(
        expr("sum(count) as deaths"),
        expr("min(days) filter (where so_far * 100 >= total * 50) as median_days"),
        expr("min(days) filter (where so_far * 100 >= total * 90) as p90_days"),
        expr("max(days) as max_days"),
    )
