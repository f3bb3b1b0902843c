"""Rank and number rows without shuffling a whole group to a single task.

Numbering is based on *runs*: contiguous, sorted sequences of rows within one partition. A row's
number is its position in its run plus the sizes of the preceding runs, so only one count per run
needs to be collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from rollcall.files.scratch import checkpoint
from rollcall.operators.joins import broadcast_if_small

SortOrder = Sequence[Column | str]

# Number of salt buckets that each key's rows are spread across when finding ties.
TIE_SALT_BUCKETS = 4096

_RUN_COLUMN = "_run"
_POSITION_COLUMN = "_position"


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, output_column: str
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based row number in ``output_column``.

    For ``n`` up to 1000 Spark applies the limit before the shuffle as well as after it, so a hot
    key sends at most ``n`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(output_column, row_number).filter(
        f"{output_column} <= {n}"
    )
    return top_rows.withColumn(output_column, col(output_column).cast("bigint"))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key. The limit also applies map-side, so hot keys shuffle little."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key."""
    return first_per_key(df, keys, [desc(column) for column in order_by])


def max_rows_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return all rows with the maximum value of ``column`` per key, including ties.

    Takes one shuffle that sends all of a key's ties to one task, so use it only if ties are few.
    """
    rank_sql = (
        f"rank() over (partition by {', '.join(keys)} order by {column} desc) as _rank"
    )
    return df.selectExpr("*", rank_sql).filter("_rank = 1").drop("_rank")


def max_rows_per_key_salted(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the same rows as ``max_rows_per_key``, using salting to handle any number of ties.

    The keys and ``column`` must not be null, and the input should be deduplicated first.

    The maximum is computed per salt bucket, and only those maxima are ranked. The top-ranked
    buckets are joined back on the salt, so no task ever holds all of a key's ties.
    """
    salted_keys = [*keys, "_salt"]
    salted = df.selectExpr("*", f"pmod(xxhash64(*), {TIE_SALT_BUCKETS}) as _salt")
    bucket_maxima = salted.groupBy(salted_keys).agg(F.max(column).alias(column))
    return salted.join(
        max_rows_per_key(bucket_maxima, keys, column), [*salted_keys, column]
    ).select(df.columns)


def repartition_before_sort(df: DataFrame, keys: SortOrder) -> DataFrame:
    """Repartition an expensive DataFrame by near-unique keys ahead of a global sort.

    A global sort reads its input twice, first to sample it. Repartitioning lets the second read
    reuse the shuffle output, so upstream joins run only once.
    """
    return df.repartition(*keys)


def number_rows(
    df: DataFrame, order_by: SortOrder, output_column: str, per: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 in the given order within each group of the non-null ``per`` columns."""
    return number_runs(build_sorted_runs(df, [*per, *order_by]), output_column, per)


def build_sorted_runs(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort globally and checkpoint the result, ready to be numbered or written in order."""
    return materialise_runs(df.orderBy(*order_by), spark_partition_id())


def materialise_runs(df: DataFrame, run_id: Column) -> DataFrame:
    """Checkpoint pre-sorted rows; ``run_id`` identifies each row's run and must sort in run order.

    Positions depend on the partitioning, so they are checkpointed to keep them stable for
    downstream steps.
    """
    return checkpoint(
        df.withColumns(
            {_RUN_COLUMN: run_id, _POSITION_COLUMN: monotonically_increasing_id()}
        )
    )


def preserve_order_for_write(
    runs: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Keep ``build_sorted_runs`` output ordered in a write partitioned by its leading sort columns.

    By default the writer sorts by the partition columns alone, which reorders ties once it spills.
    """
    return runs.sortWithinPartitions(*partition_columns, _POSITION_COLUMN)


def number_runs(
    runs: DataFrame, output_column: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers to the output of ``build_sorted_runs`` or ``materialise_runs``."""
    keys = [*per, _RUN_COLUMN]
    run_sizes = runs.groupBy(*keys).agg(
        count("*").alias("size"), F.min(_POSITION_COLUMN).alias("start")
    )
    if per:
        cumulative_count = F.sum("size").over(
            Window.partitionBy(*per).orderBy(_RUN_COLUMN)
        )
        offsets = run_sizes.select(
            *keys, (cumulative_count - expr("size + start - 1")).alias("_shift")
        )
        runs_with_offsets = runs.join(broadcast_if_small(checkpoint(offsets)), keys)
    else:
        runs_with_offsets = runs.withColumn("_shift", _partition_offset(run_sizes))
    numbered = runs_with_offsets.withColumn(
        output_column, expr(f"{_POSITION_COLUMN} + _shift")
    )
    return numbered.drop(_RUN_COLUMN, _POSITION_COLUMN, "_shift")


def _partition_offset(run_sizes: DataFrame) -> Column:
    """Look up offsets in an array literal, which is small as ungrouped data has one run per partition."""
    offsets, cumulative_count = {0: 0}, 0
    for partition, size, start in sorted(run_sizes.collect()):
        offsets[partition] = cumulative_count - start + 1
        cumulative_count += size
    offset_literals = (
        f"{offsets.get(partition, 0)}L" for partition in range(max(offsets) + 1)
    )
    return expr(f"array({', '.join(offset_literals)})[{_RUN_COLUMN}]")
