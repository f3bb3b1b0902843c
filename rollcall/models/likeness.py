"""Field comparison rules for profile pairs: mismatch, fuzzy match or exact match."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FuzzyMatchRule:
    """Criteria for treating two unequal field values as a fuzzy match.

    Attributes:
        edits: maximum edit distance for a fuzzy match.
        swaps: pairs of SQL expressions that also give a fuzzy match when equal across the two
            profiles, in either direction. ``{0}`` is a placeholder for the profile.
    """

    edits: int = 0
    swaps: tuple[tuple[str, str], ...] = ()

    @property
    def both_ways(self) -> list[tuple[str, str]]:
        """The distinct ``swaps`` pairs in both directions."""
        return sorted({*self.swaps, *(pair[::-1] for pair in self.swaps)})


_FULL_NAME_SQL = "{0}.first_name || ' ' || {0}.last_name"
_SWAPPED_NAME_SQL = "{0}.last_name || ' ' || {0}.first_name"
_BIRTH_YEAR_SQL = "left({0}.birth_date, 4)"

# Comparison fields, ordered from most to least discriminative.
FIELD_MATCH_RULES = {
    "nhs_no": FuzzyMatchRule(2),
    "last_name": FuzzyMatchRule(
        2,
        (("{0}.last_name", "{0}.alias_last_name"), (_FULL_NAME_SQL, _SWAPPED_NAME_SQL)),
    ),
    "postcode": FuzzyMatchRule(1),
    "first_name": FuzzyMatchRule(
        2,
        (
            ("{0}.first_name", "{0}.alias_first_name"),
            ("{0}.first_name", "{0}.last_name"),
        ),
    ),
    "birth_date": FuzzyMatchRule(1, ((_BIRTH_YEAR_SQL, _BIRTH_YEAR_SQL),)),
    "gender": FuzzyMatchRule(),
}


def levels() -> list[str]:
    """Build SQL expressions for each field's agreement level between ``x`` and ``y``.

    Levels are 0 (mismatch), 1 (fuzzy match), 2 (exact match), or null if either value is null.
    """
    level_exprs = []
    for field, rule in FIELD_MATCH_RULES.items():
        x, y = f"x.{field}", f"y.{field}"
        conditions = [f"levenshtein({x}, {y}, {rule.edits}) > 0"]
        conditions += [
            f"{left.format('x')} = {right.format('y')}"
            for left, right in rule.both_ways
        ]
        fuzzy_sql = f"if({' or '.join(conditions)}, 1, 0)"
        level_exprs.append(
            f"case when {x} = {y} then 2 when {x} <> {y} then {fuzzy_sql} end as {field}"
        )
    return level_exprs
