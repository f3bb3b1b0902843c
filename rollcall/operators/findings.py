"""Rules that compare registry values with service responses and produce findings."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from rollcall.functions.dates import DAY, MONTH_DAY
from rollcall.functions.text import upper_or_empty
from rollcall.layouts import DATE_FIELDS, NAME_FIELDS, RESPONSE_ORDER

MISSING = "missing"
DIFFERENT = "different"
AUTOFILLED = (f"filled_{MONTH_DAY}", f"filled_{DAY}")

# Single-field comparisons: category -> (snapshot column, label used in messages).
COMPARISONS = {
    "nhs_number": ("nhs_no", "NHS number"),
    "birth_date": ("birth_date", "Date of birth"),
    "death_date": ("death_date", "Date of death"),
    "gender": ("gender", "Gender"),
    "postcode": ("postcode", "Postcode"),
}
CATEGORIES = (*COMPARISONS, "name")

# Messages for partial traced dates, keyed by the part that was autofilled.
AUTOFILL_MESSAGES = {MONTH_DAY: "Auto filled month and day", DAY: "Auto filled day"}

FINDING_COLUMNS = (
    "batch_date",
    *RESPONSE_ORDER,
    "patient_id",
    "hospital",
    "category",
    "kind",
    "registry_value",
    "traced_value",
    "message",
)


@dataclass(frozen=True, eq=False)
class Rule:
    """A predicate on a matched record, and the finding to emit when it is true.

    ``registry_column`` and ``traced_column`` name the columns reported in the finding, if any.
    """

    category: str
    kind: str
    message: str
    fires: Column
    registry_column: str | None = None
    traced_column: str | None = None

    @cached_property
    def finding(self) -> Column:
        """The finding as a struct, or null where the rule does not fire."""
        finding_struct = struct(
            lit(self.category).alias("category"),
            lit(self.kind).alias("kind"),
            expr(f"string({self.registry_column or 'null'}) as registry_value"),
            expr(f"string({self.traced_column or 'null'}) as traced_value"),
            lit(self.message).alias("message"),
        )
        return when(self.fires, finding_struct)


@cache
def standard_rules() -> tuple[Rule, ...]:
    """Return the 15 standard rules. They fire independently, and never on a blank traced value."""
    rules = []
    for category, (registry_column, label) in COMPARISONS.items():
        traced_column = f"traced_{registry_column}"
        is_missing = isnull(registry_column) & isnotnull(traced_column)
        is_different = col(registry_column) != col(traced_column)
        rules += [
            Rule(
                category,
                MISSING,
                f"{label} missing in registry",
                is_missing,
                registry_column,
                traced_column,
            ),
            Rule(
                category,
                DIFFERENT,
                f"{label} different",
                is_different,
                registry_column,
                traced_column,
            ),
        ]
    for field in DATE_FIELDS:
        for part, message in AUTOFILL_MESSAGES.items():
            was_filled = col(f"{field}_filled") == part
            rules += [
                Rule(
                    field,
                    f"filled_{part}",
                    message,
                    was_filled,
                    None,
                    f"traced_{field}",
                )
            ]
    # One mismatched name is common (marriage, a short form); two suggest a different person.
    first_name_differs, last_name_differs = (
        upper_or_empty(name) != upper(f"traced_{name}") for name in NAME_FIELDS
    )
    return (
        *rules,
        Rule(
            "name",
            DIFFERENT,
            "Both names different",
            first_name_differs & last_name_differs,
        ),
    )


def get_discrepancy_rules() -> tuple[Rule, ...]:
    """Return the rules for missing or different registry values, excluding date autofill rules."""
    return tuple(rule for rule in standard_rules() if rule.kind in (MISSING, DIFFERENT))


def get_category_rules(category: str, *kinds: str) -> tuple[Rule, ...]:
    """Return the standard rules for a category, filtered to ``kinds`` if any are given."""
    category_rules = (rule for rule in standard_rules() if rule.category == category)
    return tuple(rule for rule in category_rules if not kinds or rule.kind in kinds)


def has_discrepancy(category: str) -> Column:
    """Return whether a matched record's value for the category is missing or different. Never null."""
    condition = lit(False)
    for rule in get_category_rules(category, MISSING, DIFFERENT):
        condition |= rule.fires.eqNullSafe(True)
    return condition


def apply_rules(matched: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return one row per finding with its record's columns, in a single pass with no shuffle."""
    rules = standard_rules() if rules is None else rules
    findings = inline(array(*(rule.finding for rule in rules)))
    return matched.select("*", findings).filter("kind is not null")


def list_findings(matched: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return findings in long format, with the source record, finding type and both values."""
    return apply_rules(matched, rules).select(*FINDING_COLUMNS)
