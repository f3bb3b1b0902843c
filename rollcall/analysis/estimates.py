"""Approximate metrics from sketches: fixed-size summaries that are built per task and merged."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from rollcall.functions.batches import in_batches
from rollcall.functions.dates import date_literal
from rollcall.functions.text import as_text, blank_to_null
from rollcall.operators.batches import batch_dates
from rollcall.settings import DEFAULTS, Settings

# HyperLogLog with 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# A frequent-items sketch of this size has a count error below 0.03% of the row count.
MAX_ITEMS_TRACKED = 10_000


def build_patient_sketches(snapshots: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HLL sketch of patient ids per batch and hospital."""
    # Ids are hashed first because a sketch would skip the empty string.
    return snapshots.groupBy(
        "batch_date", blank_to_null("hospital").alias("hospital")
    ).agg(
        count("*").alias("snapshot_rows"),
        hll_sketch_agg(xxhash64("patient_id"), HLL_LG_CONFIG_K).alias("sketch"),
    )


def refresh_sketches(stored: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Rebuild sketches from the snapshots, keeping stored ones for batches no longer archived."""
    rebuilt = build_patient_sketches(snapshots)
    if stored is None:
        return rebuilt
    return rebuilt.unionByName(stored.filter(~in_batches(batch_dates(snapshots))))


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct patient counts for each hospital.

    Only the output of ``build_patient_sketches`` is needed.
    """
    cumulative_window = Window.partitionBy("hospital").orderBy("batch_date")
    return sketches.select(
        "batch_date",
        "hospital",
        "snapshot_rows",
        hll_sketch_estimate("sketch").alias("batch_patients"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "patients_so_far"
        ),
    )


def estimate_address_age_percentiles(
    addresses: DataFrame, as_of: date, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-source percentiles of the age in days of each patient's latest address."""
    ages = (
        addresses.dropna(subset=["patient_id", "modified_date"])
        .groupBy("patient_id", blank_to_null("source_type").alias("source_type"))
        .agg(
            datediff(date_literal(as_of), F.max("modified_date").cast("date")).alias(
                "age"
            )
        )
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    source_stats = ages.groupBy("source_type").agg(
        count("*").alias("patients"),
        lit(list(percentiles)).alias("pct"),
        percentile_approx("age", quantiles, PERCENTILE_ACCURACY).alias("age_days"),
    )
    exploded = source_stats.selectExpr(
        "source_type", "patients", "inline(arrays_zip(pct, age_days))"
    )
    return exploded.selectExpr(
        "source_type", "bigint(pct) as pct", "patients", "bigint(age_days) as age_days"
    )


def find_overused_values(
    numbers: DataFrame,
    demographics: DataFrame,
    addresses: DataFrame,
    settings: Settings = DEFAULTS,
    min_share: float = 0.003,
) -> DataFrame:
    """Find values whose estimated share of an identifying column is at least ``min_share``."""
    nhs_numbers = numbers.filter(col("number_group_id") == settings.nhs_group)
    field_sources = {
        "patient_id": (numbers, "patient_id"),
        "nhs_number": (nhs_numbers, "number"),
        "last_name": (demographics, "last_name"),
        "date_of_birth": (demographics, "date_of_birth"),
        "postcode": (addresses, "postcode"),
    }
    value_dfs = (
        df.select(lit(field).alias("field"), as_text(column).alias("value"))
        for field, (df, column) in field_sources.items()
    )
    # Upper bound on the number of values that can reach min_share.
    top_k = int(1 / min_share) + 1
    top_values = (
        reduce(DataFrame.unionByName, value_dfs)
        .filter("value is not null")
        .groupBy("field")
        .agg(
            expr(
                f"approx_top_k(value, {top_k}, {max(top_k, MAX_ITEMS_TRACKED)}) as top"
            ),
            count("*").alias("total_rows"),
        )
    )
    exploded = top_values.selectExpr(
        "field", "inline(top) as (value, estimated_rows)", "total_rows"
    )
    return exploded.filter(col("estimated_rows") >= col("total_rows") * min_share)
