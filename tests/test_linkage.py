"""Record linkage tests for matches that require an exhaustive search. All people are synthetic."""

import random
from collections import defaultdict
from datetime import date, timedelta
from functools import cache
from itertools import combinations
from math import log

import pytest
from pyspark.sql import DataFrameWriter

from rollcall.models.crowd_search import find_spanning_pairs
from rollcall.models.linkage import (
    MAX_TRAINING_BLOCK_SIZE,
    link_records,
    build_registration_records,
)
from rollcall.models.match_weights import MatchModel
from rollcall.queries.identity import probabilistic_patient_linkage
from rollcall.settings import Settings
from tests.support import (
    to_multiset,
    edit_distance,
    make_df,
    collect_plan_metrics,
    spy_on,
    write_tables,
)
from tests.worked_example import Y2020, Y2021


@pytest.fixture(scope="module")
def person_of(spark, tmp_path_factory):
    """Map each registration label to its resolved person ID."""
    rng = random.Random(7)
    tables = defaultdict(list)
    patient_ids = {}

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    def random_person():
        return {
            "number": random_string("123456789", 10),
            "group": 120,
            "first": random_string("aeioubdklmnrst", 6),
            "last": random_string("aeioubdklmnrst", 8),
            "born": date(1930, 1, 1) + timedelta(rng.randrange(30_000)),
            "gender": rng.choice([1, 2]),
            "postcode": random_string("ABCDEF123456", 6),
        }

    def register(label, p, entered_at=Y2021):
        patient_id = patient_ids.setdefault(label, len(patient_ids))
        fields = (p["first"], p["last"], p["born"], None)
        tables["patient_demographics"].append(
            (patient_id, "MANUAL", *fields, p["gender"], 1, entered_at)
        )
        tables["patient_numbers"].append(
            (patient_id, p["number"], "MANUAL", p["group"], entered_at)
        )
        tables["patient_addresses"].append(
            (patient_id, "MANUAL", p["postcode"], entered_at)
        )

    def misspell_names(person):
        """Return a copy with misspelt names, so the number is the only shared blocking key."""
        return person | {field: "z" + person[field] for field in ("first", "last")}

    for i in range(300):
        person = random_person()
        noisy_copies = [
            misspell_names(person),
            person | {"number": None},
            person | {"postcode": "X"},
        ]
        register(f"original {i}", person)
        register(f"copy {i}", noisy_copies[i % 3])
        if i < 60:
            register("catch-all", person, Y2020)
    register("catch-all", random_person())

    for case, n_unrelated in (
        ("behind a stranger", 1),
        ("in a crowd", MAX_TRAINING_BLOCK_SIZE + 1),
    ):
        person = random_person()
        for i in range(n_unrelated):
            register(f"{case} {i}", random_person() | {"number": person["number"]})
        register(case, person)
        register(f"{case} again", misspell_names(person))

    for case, group in (("second number", 120), ("CHI number", 121)):
        person = random_person() | {"group": group}
        register(case, person, Y2020)
        register(case, person | {"number": random_person()["number"], "group": 120})
        register(f"{case} again", misspell_names(person))

    person = random_person()
    register("earlier postcode", person, Y2020)
    register("earlier postcode", person | {"postcode": random_person()["postcode"]})
    register("earlier postcode again", person | {"number": None, "born": None})

    data_dir = write_tables(tmp_path_factory.mktemp("people"), **tables)
    person_by_record = dict(
        probabilistic_patient_linkage(spark, data_dir)
        .select("record_id", "person_id")
        .collect()
    )
    return {
        label: person_by_record[str(patient_id)]
        for label, patient_id in patient_ids.items()
    }


@pytest.mark.parametrize(
    "case",
    [
        "behind a stranger",
        "in a crowd",
        "second number",
        "CHI number",
        "earlier postcode",
    ],
)
def test_duplicate_registrations_resolve_to_same_person(person_of, case):
    cluster = {label for label in person_of if person_of[label] == person_of[case]}
    assert cluster == {case, f"{case} again"}


def test_catch_all_registration_does_not_merge_distinct_people(person_of):
    assert len({person_of[f"original {i}"] for i in range(300)}) == 300


# Match likelihood ratios for each field, by comparison level: different, close and equal.
RATIOS = {
    "nhs_no": (0.02, 30, 60),
    "first_name": (0.1, 9, 20),
    "last_name": (0.15, 12, 25),
    "birth_date": (0.05, 6, 40),
    "gender": (0.2, 1, 2),
    "postcode": (0.3, 50, 90),
}
MODEL = MatchModel(0.001, RATIOS, dict.fromkeys(RATIOS, (1, 1, 1)))
DETAILS = [*RATIOS, "alias_first_name", "alias_last_name"]
cached_edit_distance = cache(edit_distance)


def is_close(field, x, y):
    if field == "gender":
        return False
    if field == "birth_date" and x[field][:4] == y[field][:4]:
        return True
    if field.endswith("name"):
        cross_matches = [
            x["first_name"] == y["last_name"],
            x["last_name"] == y["first_name"],
        ]
        is_swapped = any(cross_matches) if field == "first_name" else all(cross_matches)
        if (
            is_swapped
            or x[field] == y[f"alias_{field}"]
            or y[field] == x[f"alias_{field}"]
        ):
            return True
    return cached_edit_distance(x[field], y[field]) <= (
        1 if field in ("birth_date", "postcode") else 2
    )


def is_link(x, y):
    weight = log(0.001 / 0.999)
    for field, ratios in RATIOS.items():
        if x[field] and y[field]:
            weight += log(ratios[2 if x[field] == y[field] else is_close(field, x, y)])
    return weight >= log(9)


def generate_people(rng, size, shared_fields):
    """Generate people with ``shared_fields`` in common. Other fields are random, with typos and nulls."""

    def make_pool(alphabet, length):
        texts = [
            "".join(rng.choices(alphabet, k=length)) for _ in range(10 + size // 12)
        ]
        return [
            *texts,
            *(text[:-1] + "Z" for text in texts),
            *("ZZ" + text[2:] for text in texts),
        ]

    names = make_pool("ABCDEFGH", 7)
    month_days = ("01-02", "01-03", "11-24")
    pools = dict.fromkeys(DETAILS, names) | {
        "nhs_no": make_pool("12345678", 10),
        "postcode": make_pool("KLMN", 6),
        "birth_date": [
            f"{rng.randrange(1800, 2020)}-{rng.choice(month_days)}" for _ in names
        ],
        "gender": "MF",
    }
    return [
        {
            field: rng.choice(pools[field]) if rng.random() > 0.04 else None
            for field in DETAILS
        }
        | shared_fields
        for _ in range(size)
    ]


def test_clusters_match_all_pairs_scoring_for_any_block_size(spark):
    rng = random.Random(3)
    shared_name = {"first_name": "ANN", "last_name": "LEE"}
    blocks = [
        generate_people(rng, size, {"nhs_no": f"{size:010}"})
        for size in (100, 101, 1_000)
    ]
    blocks.append(generate_people(rng, 300, shared_name | {"birth_date": "1750-01-01"}))
    people, expected = [], set()
    for block in blocks:
        cluster_by_index = {i: {i + len(people)} for i in range(len(block))}
        for a, b in combinations(cluster_by_index, 2):
            if cluster_by_index[a] is not cluster_by_index[b] and is_link(
                block[a], block[b]
            ):
                merged = cluster_by_index[a] | cluster_by_index[b]
                cluster_by_index.update(
                    dict.fromkeys((n - len(people) for n in merged), merged)
                )
        clusters = set(map(frozenset, cluster_by_index.values()))
        assert 1 < len(clusters) < len(block) or block is blocks[-1]
        people, expected = people + block, expected | clusters

    rows = [(str(i), *person.values()) for i, person in enumerate(people)]
    schema = ", ".join(f"{name} string" for name in ["record_id", *DETAILS])
    records = spark.createDataFrame(rows, schema).selectExpr(
        "*",
        "'trace' record_type",
        "record_id patient_id",
        "record_id profile",
        "true is_newest",
    )
    actual = defaultdict(set)
    for row in link_records(records, model=MODEL).persons.collect():
        actual[row.person_id].add(int(row.record_id))
    assert set(map(frozenset, actual.values())) == expected


def test_similar_frequent_values_do_not_produce_cartesian_product(spark):
    field_exprs = dict.fromkeys(DETAILS, "string(null)") | {
        "nhs_no": "'1234567890'",
        "last_name": "if(id % 2 = 0, 'SMITH', 'SMYTH')",
        "postcode": "if(id % 3 = 0, 'AB12CD', 'AB12CE')",
    }
    fields = ", ".join(f"{expr} as {name}" for name, expr in field_exprs.items())
    members = spark.range(3_000).selectExpr(
        "1L as block", f"struct(id profile_id, {fields}) as x"
    )
    assert 3_000 <= find_spanning_pairs(members, MODEL, 0.9).count() <= 10 * 3_000


def make_registrations(spark, variants):
    """Build registrations from ``(profile, is_newest, fields)`` tuples. Omitted fields are null."""
    rows = [
        (profile, is_newest, *map(fields.get, DETAILS))
        for profile, is_newest, fields in variants
    ]
    schema = ", ".join(
        ["profile string", "is_newest boolean", *(f"{name} string" for name in DETAILS)]
    )
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", "'registration' record_type", "profile record_id", "profile patient_id"
    )


def collect_person_clusters(linkage):
    clusters = defaultdict(set)
    for row in linkage.persons.collect():
        clusters[row.person_id].add(row.record_id)
    return sorted(map(sorted, clusters.values()))


def test_comparison_fields_are_not_shuffled_per_blocking_key(spark, spread_out):
    rng = random.Random(11)
    name_length = 2_000
    variants = []
    for i in range(40):
        person = {
            "nhs_no": f"{rng.randrange(10**10):010}",
            "first_name": "ANN",
            "last_name": "".join(rng.choices("ABCDEFGH", k=name_length)),
            "birth_date": f"{1900 + i}-01-02",
            "postcode": f"AB{i}",
        }
        variants += [(f"{i:02}{suffix}", True, person) for suffix in "ab"]
    with spy_on(DataFrameWriter, "parquet") as write_spy:
        linkage = link_records(make_registrations(spark, variants), model=MODEL)
    assert collect_person_clusters(linkage) == [
        [f"{n:02}a", f"{n:02}b"] for n in range(40)
    ]

    dfs = [linkage.persons, *(call.args[0]._df for call in write_spy.call_args_list)]
    plan_nodes = (node for df in dfs for node in collect_plan_metrics(df))
    shuffle_bytes = sum(
        metrics["dataSize"] for name, _, metrics in plan_nodes if name == "Exchange"
    )
    assert 1 <= shuffle_bytes / (name_length * len(variants)) < 6


def test_variants_link_transitively_only_up_to_catch_all_threshold(spark):
    def make_person(index):
        letters = "ABCDEFGHIJKL"[index] * 5
        return {"nhs_no": letters * 2, "last_name": letters, "postcode": letters}

    indices_by_profile = {
        "at": (0, 1, 2),
        "next": (2, 3),
        "over": (4, 5, 6, 7),
        "far over": range(6, 12),
    }
    variants = [(f"{i:02}", True, make_person(i)) for i in range(12)]
    for profile, indices in indices_by_profile.items():
        variants += [(profile, i == indices[0], make_person(i)) for i in indices] * 2
    records = make_registrations(spark, variants)
    linkage = link_records(
        records, settings=Settings(catch_all_variants=3), model=MODEL
    )
    assert [
        cluster for cluster in collect_person_clusters(linkage) if len(cluster) > 1
    ] == [
        ["00", "01", "02", "03", "at", "next"],
        ["04", "over"],
        ["06", "far over"],
    ]


def test_each_variant_substitutes_one_alternative_into_latest_record(spark):
    old_nhs_no = "1234567890"
    new_nhs_no = "2345678901"
    numbers = [(1, old_nhs_no, "MANUAL", 120, Y2020)] * 2 + [
        (1, new_nhs_no, "MANUAL", 120, Y2021)
    ]
    demographics = [
        (1, "MANUAL", "Ann", "Lee", None, None, 2, 1, Y2020),
        (1, "FEED", None, None, None, None, None, 1, Y2021),
    ]
    addresses = [
        (patient_id, "FEED", postcode, None)
        for patient_id in (2, 2, None)
        for postcode in ("A1", "B2")
    ]
    records = build_registration_records(
        make_df(spark, "patient_numbers", numbers),
        make_df(spark, "patient_demographics", demographics),
        make_df(spark, "patient_addresses", addresses),
    )
    assert to_multiset(
        records.select("record_id", "is_newest", "nhs_no", "last_name", "postcode")
    ) == to_multiset(
        [
            ("1", True, new_nhs_no, "LEE", None),
            ("1", False, old_nhs_no, "LEE", None),
            ("1", False, new_nhs_no, None, None),
            ("2", True, None, None, "B2"),
            ("2", False, None, None, "A1"),
        ]
    )
