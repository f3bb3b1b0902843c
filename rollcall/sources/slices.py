"""Partition a database table into slices of roughly equal row count for parallel JDBC reads.

Equal-width ID ranges would be skewed by the catch-all patient, null IDs and dense ID ranges, so
boundaries come from quantiles computed in the database. A hot key (including null) that fills much
of a slice by itself is isolated and split on the quantiles of the next column.

The quantiles only affect load balancing. The predicates match every possible row exactly once, so
rows inserted after the quantiles are computed are neither dropped nor duplicated.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise
from math import ceil

# Executes a standard SQL query and returns its small result set.
Fetch = Callable[[str], Sequence[tuple]]
Value = int | datetime

_TILES_PER_SLICE = 8


def build_slice_predicates(
    fetch: Fetch,
    table: str,
    columns: Sequence[str],
    n_slices: int,
    base_predicate: str = "1 = 1",
) -> list[str]:
    """Build predicates splitting rows that match ``base_predicate`` into about ``n_slices`` slices.

    Slices are balanced by row count. ``columns`` must be integer or timestamp columns. Rows with
    equal values in all of them fall in the same slice.
    """
    if n_slices <= 1 or not columns:
        return [base_predicate]
    column, *remaining_cols = columns
    tiles = fetch(
        _build_ntile_query(table, column, n_slices * _TILES_PER_SLICE, base_predicate)
    )
    rows_per_slice = max(1, sum(size for *_, size in tiles) / n_slices)
    value_counts = Counter({None: 0})
    for low, high, size in tiles:
        value_counts[low] += size if low == high else 0
    hot_keys = {
        value: size for value, size in value_counts.items() if size > rows_per_slice / 2
    }
    range_tiles = sorted(
        tile for tile in tiles if tile[0] is not None and not {*tile[:2]} <= {*hot_keys}
    )

    exclusions = [
        f"{column} <> {_to_sql_literal(value)}"
        for value in hot_keys
        if value is not None
    ]
    predicates = []
    for low, high in pairwise(
        [None, *_find_slice_boundaries(range_tiles, rows_per_slice), None]
    ):
        lower = (
            f"{column} IS NOT NULL"
            if low is None
            else f"{column} >= {_to_sql_literal(low)}"
        )
        upper = [] if high is None else [f"{column} < {_to_sql_literal(high)}"]
        predicates.append(" AND ".join([base_predicate, lower, *upper, *exclusions]))
    for value, size in ({None: 0} | hot_keys).items():
        key_predicate = f"{base_predicate} AND {column} " + (
            "IS NULL" if value is None else f"= {_to_sql_literal(value)}"
        )
        predicates += build_slice_predicates(
            fetch, table, remaining_cols, ceil(size / rows_per_slice), key_predicate
        )
    return predicates


def _build_ntile_query(table: str, column: str, n_tiles: int, predicate: str) -> str:
    """Build a query for each tile's min, max and row count, with nulls in an extra tile."""
    ranked_sql = (
        f"SELECT {column}, NTILE({n_tiles}) OVER (ORDER BY {column}) AS tile "
        f"FROM {table} WHERE {predicate} AND {column} IS NOT NULL "
        f"UNION ALL SELECT {column}, 0 FROM {table} WHERE {predicate} AND {column} IS NULL"
    )
    aggregates = f"MIN({column}) AS low, MAX({column}) AS high, COUNT(*) AS n_rows"
    return f"SELECT {aggregates} FROM ({ranked_sql}) ranked GROUP BY tile"


def _find_slice_boundaries(
    tiles: Sequence[tuple[Value, Value, int]], rows_per_slice: float
) -> list[Value]:
    """Return boundaries that group sorted tiles into slices of about ``rows_per_slice`` rows."""
    boundaries, row_count = [], 0
    for low, _, size in tiles:
        if (
            row_count
            and row_count + size / 2 > rows_per_slice
            and low not in boundaries[-1:]
        ):
            boundaries.append(low)
            row_count = 0
        row_count += size
    return boundaries


def _to_sql_literal(value: Value) -> str:
    return f"TIMESTAMP '{value}'" if isinstance(value, datetime) else str(int(value))
