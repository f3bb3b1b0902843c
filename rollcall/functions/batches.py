"""Batch names, which link a snapshot to its request, responses and log entry."""

import re
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract

from rollcall.functions.dates import try_parse_date

BATCH_PREFIX = "registry_audit_file_"
BATCH_PATTERN = BATCH_PREFIX + "([0-9]{4}-[0-9]{2}-[0-9]{2})"


def format_batch_name(batch_date: date) -> str:
    """Return the batch name for the given date."""
    return f"{BATCH_PREFIX}{batch_date.isoformat()}"


def parse_batch_date(name: str) -> date | None:
    """Parse the batch date from a name. Driver-side equivalent of ``extract_batch_date``."""
    match = re.search(BATCH_PATTERN, name)
    try:
        return match and date.fromisoformat(match[1])
    except ValueError:
        return None


def extract_batch_date(text: Column | str) -> Column:
    """Extract the date from the first batch name in the text, or null if missing or invalid."""
    return try_parse_date(regexp_extract(text, BATCH_PATTERN, 1))


def extract_batch_date_from_path() -> Column:
    """Extract the date from the last batch name in a row's source file path."""
    return try_parse_date(
        regexp_extract("_metadata.file_path", f".*{BATCH_PATTERN}", 1)
    )


def in_batches(batch_dates: Iterable[date | None]) -> Column:
    """Return a predicate for whether a row's ``batch_date`` is in ``batch_dates``."""
    literals = ", ".join(
        f"date'{batch_date}'" for batch_date in batch_dates if batch_date
    )
    return expr(f"batch_date in ({literals})" if literals else "false")


def by_batch(values: Mapping[date, date | int], value_type: str) -> Column:
    """Look up a row's ``batch_date`` in ``values``, returning null if it is missing."""
    entries = ", ".join(
        f"date'{batch_date}', '{value}'" for batch_date, value in values.items()
    )
    return expr(f"cast(map({entries}) as map<date, {value_type}>)[batch_date]")
