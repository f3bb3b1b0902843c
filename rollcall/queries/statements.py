"""What the queries return, stated a second time as plain SQL in DuckDB's dialect.

``sql/<name>.sql`` states the query or intermediate table of that name, over the input tables and
over other statements. The statements are written for clarity, not scale; the tests compare each
query with its own.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b")


def has_statement(name: str) -> bool:
    """Whether there is a statement of this name."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """The named statement as one query, preceded by all those that it builds on."""
    parts: dict[str, str] = {}
    _collect_dependencies(name, parts)
    clauses = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, parts: dict[str, str]) -> None:
    text = _load_sql(name)
    for used in _TABLE_REFERENCE_PATTERN.findall(text):
        if used not in parts and (has_statement(used) or "__" in used):
            _collect_dependencies(used, parts)
    parts[name] = text


def _load_sql(name: str) -> str:
    """A statement's file; or for ``<name>__<variant>``, that of ``name`` over varied tables."""
    if has_statement(name):
        return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    plain, variant = name.split("__")

    def varied(use: re.Match) -> str:
        varies = has_statement(use[1]) or has_statement(f"{use[1]}__{variant}")
        return f"{use[0]}__{variant}" if varies else use[0]

    return _TABLE_REFERENCE_PATTERN.sub(varied, _load_sql(plain))
