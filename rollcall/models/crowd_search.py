"""Record linkage within arbitrarily large blocks, without enumerating all pairs.

A *sub-block* (the ``meeting`` column) has a left side, a right side and a lower bound on the match
weight of every pair across them. Each block starts as one sub-block with all members on both
sides. Each field in turn splits it into smaller sub-blocks: one per value present on both sides,
plus those for fuzzy matches, for nulls, and a fallback that treats any two values as different.
Every pair therefore ends up in a sub-block that carries its exact weight.

Sub-blocks that can no longer reach the threshold are pruned. If a sub-block is guaranteed to reach
it, all of its pairs are links, so pairing each member with the first member of the other side gives
the same connected components. The cost of two frequent values is thus the sum of their row counts
rather than the product.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rollcall.files.scratch import stage
from rollcall.models.likeness import FIELD_MATCH_RULES
from rollcall.models.match_weights import MatchModel, log_odds
from rollcall.operators.joins import join_skewed
from rollcall.operators.similarity import find_similar_text_pairs

# Allow for floating-point error: pair scoring sums the weights in a different order.
_ROUNDING_TOLERANCE = 1e-9
_MEMBER_COLUMNS = ["block", "is_left", "x"]


def find_spanning_pairs(
    members: DataFrame, model: MatchModel, min_confidence: float
) -> DataFrame:
    """Return candidate pairs ``x, y`` that yield the same components as all-pairs scoring.

    ``members`` has columns ``block, x``, and the model must be monotone. The result can include
    non-matches, so every pair still needs to be scored.
    """
    fuzzy_matches = _find_fuzzy_matches(members)
    pairs = []
    pending = members.selectExpr(
        "block",
        "explode(array(true, false)) as is_left",
        "x",
        "block as meeting",
        f"{model.prior_weight - log_odds(min_confidence)}D as surplus",
    )
    for index, field in enumerate(FIELD_MATCH_RULES):
        remaining_weights = [
            [0, *model.weights(name)] for name in list(FIELD_MATCH_RULES)[index + 1 :]
        ]
        min_remaining = sum(map(min, remaining_weights))
        max_remaining = sum(map(max, remaining_weights))
        sub_blocks = _split_into_sub_blocks(pending, field, model, fuzzy_matches)
        candidates = stage(
            _filter_two_sided_blocks(
                sub_blocks.filter(
                    col("surplus") + max_remaining >= -_ROUNDING_TOLERANCE
                )
            )
        )
        is_resolved = col("has_loner") | (
            col("surplus") + min_remaining >= -_ROUNDING_TOLERANCE
        )
        representative_sql = "if(is_left, first_right, first_left) as y"
        pairs.append(candidates.filter(is_resolved).selectExpr("x", representative_sql))
        pending = candidates.filter(~is_resolved)
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, pairs)


def _find_fuzzy_matches(members: DataFrame) -> DataFrame:
    """Find value pairs ``text, other`` within the edit distance limit, per block and field."""
    fields_sql = ", ".join(
        f"struct('{field}' as detail, {rule.edits} as edits, x.{field} as text)"
        for field, rule in FIELD_MATCH_RULES.items()
        if rule.edits
    )
    values = (
        members.selectExpr("block", f"inline(array({fields_sql}))").dropna().distinct()
    )
    texts = stage(values.selectExpr("struct(block, detail, edits) as block", "text"))
    similar_pairs = find_similar_text_pairs(texts).filter("distance <= block.edits")
    symmetric_pairs_sql = "stack(2, text_a, text_b, text_b, text_a) as (text, other)"
    return stage(
        similar_pairs.selectExpr("block.block", "block.detail", symmetric_pairs_sql)
    )


def _split_into_sub_blocks(
    members: DataFrame, field: str, model: MatchModel, fuzzy_matches: DataFrame
) -> DataFrame:
    """Assign each member to every child sub-block that applies to its value of ``field``."""
    mismatch_weight, fuzzy_weight, exact_weight = model.weights(field)
    value = f"x.{field}"

    def key_if_not_null(key: str) -> str:
        return f"if({value} is null, null, {key.format('x')})"

    # Match type -> (weight, left join key, right join key).
    match_types = {
        "equal": (exact_weight, value, value),
        "misspelt": (fuzzy_weight, value, "null"),
        "anyhow": (mismatch_weight, key_if_not_null("''"), key_if_not_null("''")),
        "left blank": (0, f"if({value} is null, '', null)", "''"),
        "right blank": (0, key_if_not_null("''"), f"if({value} is null, '', null)"),
    }
    for index, keys in enumerate(FIELD_MATCH_RULES[field].both_ways):
        match_types[f"swap {index}"] = (fuzzy_weight, *map(key_if_not_null, keys))
    match_types_sql = ", ".join(
        f"struct('{match_type}' as way, {weight}D as weight, if(is_left, {left_key}, {right_key}) as key)"
        for match_type, (weight, left_key, right_key) in match_types.items()
    )
    base_columns = [*_MEMBER_COLUMNS, "meeting", "surplus"]
    right_members = members.filter("not is_left").withColumn("text", col(value))
    fuzzy_members = right_members.join(
        fuzzy_matches.filter(col("detail") == field), ["block", "text"]
    )
    assignments = members.selectExpr(
        *base_columns, f"inline(array({match_types_sql}))"
    ).union(
        fuzzy_members.selectExpr(
            *base_columns, "'misspelt'", f"{fuzzy_weight}D", "other"
        )
    )
    return assignments.filter("key is not null").selectExpr(
        *_MEMBER_COLUMNS,
        "xxhash64(meeting, way, key) as meeting",
        "surplus + weight as surplus",
    )


def _filter_two_sided_blocks(members: DataFrame) -> DataFrame:
    """Keep members of sub-blocks with two non-empty sides, adding each side's first member.

    ``has_loner`` flags sub-blocks where one side has a single member. In those, pairing with the
    first member already covers every pair.
    """
    sides = members.groupBy("meeting").agg(
        expr("min(x) filter (where is_left) as first_left"),
        expr("min(x) filter (where not is_left) as first_right"),
        expr("least(count_if(is_left), count_if(not is_left)) = 1 as has_loner"),
    )
    return join_skewed(members, sides.dropna(), ["meeting"])
