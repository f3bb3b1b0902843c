"""Test the generic operators against brute-force results on inputs with many partitions."""

import random
from datetime import date
from itertools import combinations, groupby

import pytest

from rollcall.operators import joins
from rollcall.operators.graphs import connected_components, resolve_chains
from rollcall.operators.ordering import number_rows
from rollcall.operators.periods import build_value_periods
from rollcall.operators.similarity import find_similar_text_pairs
from tests.support import to_multiset, edit_distance, make_df

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_ROW_LIMIT, 0])
def test_rows_are_numbered_within_groups_that_span_partitions(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_limit)
    rng = random.Random(1)
    rows = [(rng.choice("aaaaaaabc"), rng.randrange(-50, 500)) for _ in range(900)] + [
        ("d", 0)
    ]
    numbered = number_rows(
        make_df(spark, "g string, v bigint", rows), ["v"], "n", per=["g"]
    )
    groups = groupby(sorted(rows), key=lambda row: row[0])
    expected = [
        (*row, n) for _, group in groups for n, row in enumerate(group, start=1)
    ]
    assert to_multiset(numbered) == to_multiset(expected)


@pytest.mark.parametrize("size", [0, 1, 700])
def test_rows_are_numbered_globally(spark, size):
    values = [(n * 7919) % 300 * 10**15 for n in range(size)]
    numbered = number_rows(
        make_df(spark, "v bigint", [(v,) for v in values]), ["v"], "n"
    )
    assert to_multiset(numbered) == to_multiset(
        (v, n) for n, v in enumerate(sorted(values), start=1)
    )


def test_row_numbers_are_stable_after_shuffle_file_loss(spark):
    # Use nondeterministic input so that any recomputation changes the result.
    nondeterministic = spark.range(500).selectExpr(
        "java_method('java.util.UUID', 'randomUUID') as v"
    )
    numbered = number_rows(nondeterministic, ["v"], "n")
    before = to_multiset(numbered.select("*"))
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(numbered.select("*")) == before


@pytest.mark.parametrize("edges_per_chunk", [1, 1000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, edges_per_chunk):
    ids = random.Random(2).sample(range(-500, 500), 200)
    path = ids[:90]
    star = ids[90:170]
    cycle = ids[170:190]
    pair = [2**62, 2**62 + 1]
    edges = [*zip(path, path[1:]), *((star[0], node) for node in star), tuple(pair)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2 + [
        (ids[-1], ids[-1]),
        (ids[-2], None),
    ]
    actual = connected_components(
        make_df(spark, "a bigint, b bigint", edges), edges_per_chunk
    )
    expected = [
        (node, min(component))
        for component in (path, star, cycle, pair)
        for node in component
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    rng = random.Random(3)
    successors = {n: n + 1 for n in range(1000, 1040)} | {
        n: rng.randrange(64) for n in range(60)
    }
    successors |= {70: 71, 71: 70, 72: 71, 73: 73}

    def traverse(start):
        node = start
        for hops in range(1, len(successors) + 1):
            node = successors[node]
            if node not in successors:
                return node, hops
        return None, None

    actual = resolve_chains(
        make_df(spark, "start bigint, next bigint", list(successors.items()))
    )
    assert to_multiset(actual) == to_multiset(
        (start, successors[start], *traverse(start)) for start in successors
    )


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_similar_text_pairs_match_brute_force(spark, crowd):
    rng = random.Random(4)

    def add_typo(word):
        pos = rng.randrange(len(word) + 1)
        return word[:pos] + rng.choice(["", *"abé😀"]) + word[pos + rng.randrange(2) :]

    texts = set()
    for length in (1, 2, 3, 5, 8, 13, 17, 40):
        word = "".join(rng.choices("abé😀", k=length))
        variants = [word, *(add_typo(word) for _ in range(8))]
        variants += [add_typo(variant) for variant in variants * 3]
        texts |= {(rng.choice([1, 1, 1, 2]), variant) for variant in variants}
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in combinations(sorted(texts), 2)
        if block == other_block and (distance := edit_distance(a, b)) <= 2
    ]
    actual = find_similar_text_pairs(
        make_df(spark, "block bigint, text string", sorted(texts)), crowd
    )
    assert len(expected) > 1000
    assert to_multiset(actual) == to_multiset(expected)


def test_periods_end_at_first_observation_without_their_value(spark):
    def month_start(month):
        return month and date(2024, month, 1)

    observations = [("p", 1, "xy"), ("p", 2, "x"), ("p", 4, "xy"), ("p", 5, "")]
    observations += [("q", 2, "x"), ("r", 3, "")]
    df = make_df(
        spark,
        "patient_id string, batch_date date, letters string",
        [
            (patient_id, month_start(month), letters)
            for patient_id, month, letters in observations
        ],
    ).selectExpr(
        "patient_id", "batch_date", "regexp_extract_all(letters, '.', 0) as values"
    )
    assert to_multiset(build_value_periods(df)) == to_multiset(
        [
            ("p", "x", 1, month_start(1), month_start(4), month_start(5), 3),
            ("p", "y", 1, month_start(1), month_start(1), month_start(2), 1),
            ("p", "y", 2, month_start(4), month_start(4), month_start(5), 1),
            ("q", "x", 1, month_start(2), month_start(2), None, 1),
        ]
    )
