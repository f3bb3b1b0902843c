"""Hot key detection: find patients with too many rows for one task, without shuffling the rows.

Each scan task builds a frequent-items sketch of its partition, and only the sketch is shuffled. A
patient with a given share of a table has at least that share of some partition, so any patient with
more than 1/2000 of a large table is detected. Flagging a patient affects only how the work is
partitioned, never the result.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcall.files.scratch import checkpoint
from rollcall.operators.joins import broadcast_if_small, join_skewed

# Below this many rows per table, one task can easily handle a patient's row combinations.
HOT_KEY_CANDIDATE_ROWS = 24

_SUMMARY_SIZE = 10_000


@dataclass(frozen=True)
class Suspects:
    """Candidate hot keys: patients with at least ``HOT_KEY_CANDIDATE_ROWS`` rows in any sketch.

    ``ids`` is None if there are no candidates.
    """

    ids: DataFrame | None

    @classmethod
    def among(cls, *tables: DataFrame) -> "Suspects":
        """Find candidate hot keys in a single scan of the tables' ``patient_id`` columns."""
        ids = reduce(DataFrame.union, (df.select("patient_id") for df in tables))
        sketch = expr(
            f"approx_top_k(patient_id, {_SUMMARY_SIZE}, {_SUMMARY_SIZE}) as summary"
        )
        partition_sketches = (
            ids.selectExpr("*", "spark_partition_id() as task")
            .groupBy("task")
            .agg(sketch)
        )
        frequent_items_sql = f"filter(summary, top -> top.count >= {HOT_KEY_CANDIDATE_ROWS} and top.item is not null)"
        candidates = checkpoint(
            partition_sketches.selectExpr(
                f"explode({frequent_items_sql}.item) as patient_id"
            )
        )
        return cls(
            None
            if candidates.isEmpty()
            else broadcast_if_small(checkpoint(candidates.distinct()))
        )

    def __bool__(self) -> bool:
        return self.ids is not None

    def theirs(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a candidate hot key. Requires at least one candidate."""
        return join_skewed(rows, self.ids, ["patient_id"], "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows without a candidate hot key."""
        return (
            join_skewed(rows, self.ids, ["patient_id"], "left_anti") if self else rows
        )
