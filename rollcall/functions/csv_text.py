"""CSV records in a string column. Quotes are escaped by doubling and whitespace is preserved."""

from collections.abc import Iterable, Mapping
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    from_csv,
    lit,
    regexp_count,
    regexp_replace,
)

# Spark's default escape character is a backslash, which would corrupt values that contain one.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'


def count_fields(record: Column | str) -> Column:
    """Count the fields in a record, including empty ones. Quoted commas are not delimiters."""
    comma_count = regexp_count(
        regexp_replace(record, _QUOTED_FIELD_PATTERN, ""), lit(",")
    )
    return comma_count.cast("bigint") + 1


def parse_record(
    record: Column | str, positions: Mapping[str, int], width: int
) -> Column:
    """Parse a record into a struct, naming its fields according to ``positions``.

    Blank and missing fields are null. The corrupt record column, ``misfit``, is null if and only
    if the record has ``width`` fields, so well-formed records need no separate field count.
    """
    names = {position: name for name, position in positions.items()}
    fields = [names.get(position, f"unused_{position}") for position in range(width)]
    schema = ", ".join(f"{field} string" for field in [*fields, "misfit"])
    return from_csv(
        record, schema, {**QUOTE_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    )


def replace_numeric_field(
    record: Column | str, position: int, number: Column
) -> Column:
    """Replace the digits of the field at ``position`` with ``number``, leaving the rest intact."""
    prefix_pattern = f'^((?:(?:{_QUOTED_FIELD_PATTERN}|[^,]*),){{{position}}}"?)'
    # The backslash stops the number's first digit from being parsed as part of the group reference.
    replacement = concat(lit("$1\\"), number.cast("string"))
    return regexp_replace(record, f"{prefix_pattern}[0-9]+", replacement)


def format_record(columns: Iterable[str | None]) -> Column:
    """Join string columns into a record, quoting only where needed. ``None`` is an empty field."""
    fields = []
    for is_empty, run in groupby(columns, key=lambda column: column is None):
        # Merge consecutive empty fields into one literal to keep codegen small for sparse layouts.
        fields += (
            ["'" + ",".join("" for _ in run) + "'"]
            if is_empty
            else map(_format_field, run)
        )
    return expr(f"concat_ws(',', {', '.join(fields)})")


def _format_field(column: str) -> str:
    needs_quotes = " or ".join(f"contains({column}, '{char}')" for char in '",\r\n')
    quoted = f"""concat('"', replace({column}, '"', '""'), '"')"""
    return f"if({needs_quotes}, {quoted}, coalesce({column}, ''))"
