"""DuckDB reference implementations of the queries, as far as plain SQL can express them."""

from importlib.resources import files


def load_sql_statement(name: str) -> str:
    """Load ``sql/<name>.sql``. The statements are written for clarity, not for scale."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
