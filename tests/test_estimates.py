"""Tests that compare sketches with exact counts and evaluate models on held-out labels."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from rollcall.analysis import estimates
from rollcall.files.versions import VersionedFolder
from rollcall.models.match_weights import MATCH_FIELDS
from rollcall.queries import estimates as estimate_queries
from rollcall.queries import identity
from rollcall.queries.statements import build_statement
from tests.support import (
    BATCH,
    to_multiset,
    connect_duckdb,
    make_run_log_row,
    make_response_record,
    make_response_lines,
    make_snapshot_row,
    write_tables,
)


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_patient_estimates_are_within_five_percent(spark, data_dir, folder):
    ids_by_group = defaultdict(list)
    snapshots_sql = (
        "select nullif(hospital, ''), batch_date, patient_id from audit_snapshots"
    )
    for hospital, batch_date, patient_id in (
        connect_duckdb(data_dir).sql(snapshots_sql).fetchall()
    ):
        ids_by_group[hospital, batch_date].append(patient_id)
    results = estimate_queries.approx_patients_per_hospital(
        spark, data_dir, folder.uri
    ).collect()
    assert Counter((row.hospital, row.batch_date) for row in results) == Counter(
        ids_by_group.keys()
    )
    for (
        batch_date,
        hospital,
        snapshot_rows,
        batch_estimate,
        cumulative_estimate,
    ) in results:
        cumulative_ids = {
            p
            for (h, d), ids in ids_by_group.items()
            if h == hospital and d <= batch_date
            for p in ids
        }
        assert snapshot_rows == len(ids_by_group[hospital, batch_date])
        assert batch_estimate == pytest.approx(
            len(set(ids_by_group[hospital, batch_date])), rel=0.05, abs=2
        )
        assert cumulative_estimate == pytest.approx(
            len(cumulative_ids), rel=0.05, abs=2
        )
    assert VersionedFolder(folder).read().filter("length(sketch) > 17000").isEmpty()


def test_sketches_persist_after_source_snapshots_are_removed(spark, tmp_path, folder):
    for batch_date, patient_ids in {date(2024, 1, 1): "abc", BATCH: "cd"}.items():
        rows = [
            make_snapshot_row(i, patient_id, batch_date)
            for i, patient_id in enumerate(patient_ids)
        ]
        data_dir = write_tables(tmp_path / str(batch_date), audit_snapshots=rows)
        result_df = estimate_queries.approx_patients_per_hospital(
            spark, data_dir, folder.uri
        )
    assert [
        row.patients_so_far for row in result_df.orderBy("batch_date").collect()
    ] == [3, 4]


def test_address_age_rank_error_is_within_half_a_percentile(spark, data_dir):
    ages_sql = """
        select source, list(age order by age) from (
            select nullif(source_type, '') as source,
                date '2025-07-01' - max(modified_date)::date as age
            from patient_addresses
            where patient_id is not null and modified_date is not null
            group by patient_id, source
        ) group by source
    """
    exact_ages = dict(connect_duckdb(data_dir).sql(ages_sql).fetchall())
    results = estimate_queries.approx_address_age(spark, data_dir).collect()
    assert Counter(row[:2] for row in results) == {
        (s, pct): 1 for s in exact_ages for pct in (50, 90, 99)
    }
    for source, pct, patient_count, age in results:
        assert patient_count == len(exact_ages[source]) and age in exact_ages[source]
        assert 100 * bisect_right(exact_ages[source], age) / patient_count >= pct - 0.5
        assert 100 * bisect_left(exact_ages[source], age) / patient_count <= pct + 0.5


def test_all_frequent_values_are_detected_with_counts_within_tolerance(spark, data_dir):
    sql_by_field = {
        "patient_id": "patient_id::varchar from patient_numbers",
        "nhs_number": "number from patient_numbers where number_group_id = 120",
        "last_name": "last_name from patient_demographics",
        "date_of_birth": "date_of_birth::varchar from patient_demographics",
        "postcode": "postcode from patient_addresses",
    }
    results = estimate_queries.frequent_values(spark, data_dir).collect()
    for field, sql_fragment in sql_by_field.items():
        exact_counts = Counter(
            v
            for (v,) in connect_duckdb(data_dir)
            .sql(f"select {sql_fragment}")
            .fetchall()
            if v
        )
        total = exact_counts.total()
        rows_by_value = {row.value: row for row in results if row.field == field}
        assert {
            value for value, n in exact_counts.items() if n >= 0.004 * total
        } <= set(rows_by_value)
        for value, row in rows_by_value.items():
            assert row.total_rows == total and exact_counts[value] >= 0.002 * total
            assert abs(row.estimated_rows - exact_counts[value]) <= 0.001 * total


def test_value_at_frequency_threshold_is_detected_in_high_cardinality_column(spark):
    df = spark.range(400_000, numPartitions=4).selectExpr(
        "if(id % 250 = 0, -1, id) as patient_id",
        "0 as number_group_id",
        *(
            f"'' as {name}"
            for name in ("number", "last_name", "date_of_birth", "postcode")
        ),
    )
    (result,) = estimates.find_overused_values(df, df, df).collect()
    assert result.value == "-1" and result.estimated_rows == pytest.approx(
        1600, abs=400
    )


def test_match_weights_equal_python_reference_implementation(spark, awkward_dir):
    agreements = defaultdict(dict)
    comparisons_sql = f"select file_name, line_no, field, held = traced from ({build_statement('compared_fields')})"
    for *record_key, field, agrees in (
        connect_duckdb(awkward_dir).sql(comparisons_sql).fetchall()
    ):
        if field in MATCH_FIELDS and agrees is not None:
            agreements[tuple(record_key)][field] = agrees
    rows = list(agreements.values())

    def clamp(value):
        return min(max(value, 1e-6), 1 - 1e-6)

    def compute_likelihood(row, rates):
        return math.prod(
            rates[name] if is_equal else 1 - rates[name]
            for name, is_equal in row.items()
        )

    def compute_agreement_rate(field, weights):
        observed = [
            (weight, row[field]) for weight, row in zip(weights, rows) if field in row
        ]
        return clamp(
            sum(w for w, agrees in observed if agrees) / sum(w for w, _ in observed)
        )

    prior, m, u = (
        0.9,
        dict.fromkeys(MATCH_FIELDS, 0.9),
        dict.fromkeys(MATCH_FIELDS, 0.1),
    )
    for _ in range(20):
        posteriors = [
            1
            / (
                1
                + (1 - prior)
                * compute_likelihood(row, u)
                / (prior * compute_likelihood(row, m))
            )
            for row in rows
        ]
        prior = clamp(sum(posteriors) / len(rows))
        m = {field: compute_agreement_rate(field, posteriors) for field in m}
        u = {
            field: compute_agreement_rate(field, [1 - weight for weight in posteriors])
            for field in u
        }

    results = identity.match_weight_estimation(spark, awkward_dir).collect()
    assert [row.field for row in results] == list(MATCH_FIELDS)
    for field, *values in results:
        observed = [row[field] for row in rows if field in row]
        expected = [len(observed), sum(observed), m[field], u[field], prior]
        assert values == pytest.approx(expected, abs=1e-9)


def test_wrong_person_responses_are_distinguished_from_single_field_errors(
    spark, tmp_path
):
    def make_demographics(n):
        birth_date = date(1950, 1, 1) + timedelta(n)
        placeholders = {field: f"{field} {n}" for field in MATCH_FIELDS}
        return placeholders | {
            "birth_date": birth_date.isoformat(),
            "gender": str(n % 2),
        }

    wrong_person_death_dates = {7: "2020", 40: "", 123: ""}
    responses = [make_response_record("0")]
    for n in range(200):
        if n in wrong_person_death_dates:
            responses.append(
                make_response_record(
                    str(n),
                    **make_demographics(1000),
                    death_date=wrong_person_death_dates[n],
                )
            )
        else:
            field_error = {MATCH_FIELDS[n % 6]: "19" * (n % 5)} if n % 7 < 3 else {}
            responses.append(
                make_response_record(str(n), **make_demographics(n) | field_error)
            )
    snapshots = [
        make_snapshot_row(n, str(n), **make_demographics(n)) for n in range(200)
    ]
    lines = make_response_lines(responses)
    data_dir = write_tables(tmp_path, audit_snapshots=snapshots, response_lines=lines)
    result_df = identity.wrong_person_answers(spark, data_dir).select(
        "patient_id", "reports_death"
    )
    assert dict(result_df.collect()) == {"7": True, "40": False, "123": False}


def area_under_curve(rows):
    """Return the ROC AUC: the probability that a random positive scores above a random negative."""
    negatives = sorted(row.risk for row in rows if row.label == 0)
    positives = [row.risk for row in rows if row.label == 1]
    doubled_u_statistic = sum(
        bisect_left(negatives, risk) + bisect_right(negatives, risk)
        for risk in positives
    )
    return doubled_u_statistic / (2 * len(negatives) * len(positives))


@pytest.mark.parametrize(
    "query, least_area, covered, label",
    [
        (
            estimate_queries.trace_failure_model,
            0.7,
            "true",
            "min(m.traced_nhs_no is null)",
        ),
        (
            estimate_queries.unrecorded_death_model,
            0.62,
            "s.death_date is null",
            "max(m.traced_death_date is not null) filter (m.traced_nhs_no is not null)",
        ),
    ],
    ids=["trace failure", "unrecorded death"],
)
def test_risk_scores_meet_auc_and_calibration_thresholds_on_latest_batch(
    spark, data_root, query, least_area, covered, label
):
    data_dir = str(data_root / "sf0.1")
    labels_sql = f"""
        select patient_id, if(count(line_no) > 0, {label}, null)::bigint
        from ({build_statement("last_row_per_id")}) s
        join ({build_statement("latest_batch")}) using (batch_date)
        left join ({build_statement("matched_records")}) m using (batch_date, patient_id)
        where {covered}
        group by patient_id
    """
    rows = query(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        connect_duckdb(data_dir).sql(labels_sql).fetchall()
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    assert area_under_curve(rows) >= least_area
    errors = [row.risk - row.label for row in rows if row.label is not None]
    assert abs(sum(errors) / len(errors)) < 0.05


def compute_failure_risks(spark, path, is_traced_earlier, is_traced_latest):
    """Return trace failure risks for 20 patients, where even IDs have no NHS number.

    The two predicates determine which patients were traced in the earlier and latest batches.
    """
    nhs_numbers = [None, "9434765919"]
    snapshots = []
    lines = []
    for batch_date, is_traced in {
        date(2024, 1, 1): is_traced_earlier,
        BATCH: is_traced_latest,
    }.items():
        snapshots += [
            make_snapshot_row(n, str(n), batch_date, nhs_no=nhs_numbers[n % 2])
            for n in range(20)
        ]
        lines += make_response_lines(
            [
                make_response_record(str(n), nhs_no="1" * is_traced(n))
                for n in range(20)
            ],
            batch_date,
        )
    tables = {
        "audit_snapshots": snapshots,
        "response_lines": lines,
        "run_log": [make_run_log_row(1)],
    }
    risks_df = estimate_queries.trace_failure_model(spark, write_tables(path, **tables))
    return {int(row.patient_id): row.risk for row in risks_df.collect()}


def test_latest_responses_do_not_leak_into_risk_scores(spark, tmp_path):
    baseline_risks = compute_failure_risks(
        spark, tmp_path / "a", lambda n: n % 2, lambda n: n % 2
    )
    flipped_label_risks = compute_failure_risks(
        spark, tmp_path / "b", lambda n: n % 2, lambda n: 1 - n % 2
    )
    assert baseline_risks == pytest.approx(flipped_label_risks)
    assert baseline_risks[0] > 0.9 > 0.1 > baseline_risks[1]


def test_single_class_training_data_yields_constant_risk(spark, tmp_path):
    risks = compute_failure_risks(spark, tmp_path, lambda _: True, lambda n: n % 2)
    assert len(risks) == 20 and len(set(risks.values())) == 1


def test_death_risk_increases_with_age_and_handles_invalid_birth_dates(spark, tmp_path):
    birth_dates = [f"{1925 + 2 * n}-06-01" for n in range(40)] + [
        None,
        "",
        "--",
        "8003-04-01",
    ]
    snapshots, lines = [], []
    for batch_date in (date(2024, 1, 1), BATCH):
        snapshots += [
            make_snapshot_row(n, str(n), batch_date, birth_date=b)
            for n, b in enumerate(birth_dates)
        ]
        snapshots += [
            make_snapshot_row(98, "dead", batch_date, death_date="x"),
            make_snapshot_row(99, "lost", batch_date),
        ]
        responses = [
            make_response_record(str(n), nhs_no="1", death_date="2023" * (n < 12))
            for n in range(43)
        ]
        lines += make_response_lines(
            [*responses, make_response_record("lost", death_date="2023")], batch_date
        )
    tables = {
        "audit_snapshots": snapshots,
        "response_lines": lines,
        "run_log": [make_run_log_row(1)],
    }
    data_dir = write_tables(tmp_path, **tables)
    rows = estimate_queries.unrecorded_death_model(spark, data_dir).collect()
    expected_labels = {str(n): int(n < 12) for n in range(43)} | {
        "43": None,
        "lost": None,
    }
    assert {row.patient_id: row.label for row in rows} == expected_labels
    assert all(0 <= row.risk <= 1 for row in rows)
    assert area_under_curve(rows) > 0.95


def test_linkage_assigns_one_person_id_to_every_edge_case_record(spark, awkward_dir):
    record_ids_sql = f"""
        select patient_id::varchar from ({build_statement("registry_scan")})
        where table_name like 'patient%' and patient_id is not null
        union
        select file_name || ':' || line_no from ({build_statement("matched_records")})
        where traced_nhs_no is not null
    """
    linkage_df = identity.probabilistic_patient_linkage(spark, awkward_dir)
    assigned_df = linkage_df.filter("person_id <= profile_id").select("record_id")
    assert to_multiset(assigned_df) == to_multiset(
        connect_duckdb(awkward_dir).sql(record_ids_sql).fetchall()
    )


def test_linkage_merges_noisy_duplicates_but_not_relatives(spark, tmp_path):
    rng = random.Random(5)

    def make_random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    def make_random_person():
        return {
            "number": make_random_string("0123456789", 10),
            "first": make_random_string("aeioubdklmnrst", 6),
            "last": make_random_string("aeioubdklmnrst", 8),
            "born": date(1930, 1, 1) + timedelta(rng.randrange(30_000)),
            "gender": rng.choice([1, 2]),
            "postcode": make_random_string("ABCDEF123456", 6),
        }

    # Each synthetic person is registered twice, and the duplicate has one type of corruption. Each
    # also has a relative at the same address, and some relatives share the person's NHS number.
    people = []
    for person_idx in range(300):
        person = make_random_person()
        corruption = [
            {"number": "9999999999", "first": person["first"][:-1]},
            {"number": None, "first": person["last"], "last": person["first"]},
            {
                "last": make_random_person()["last"],
                "postcode": make_random_person()["postcode"],
            },
            {"born": date(1900, 1, 1), "first": person["first"].upper() + " "},
            {"number": person["number"][:-1] + "x", "postcode": None},
        ][person_idx % 5]
        shared_fields = ["last", "postcode"] + ["number"] * (person_idx % 50 == 0)
        relative = make_random_person() | {
            field: person[field] for field in shared_fields
        }
        people += [person, person | corruption, relative]
    tables = defaultdict(list)
    for i, p in enumerate(people):
        demographics = (p["first"], p["last"], p["born"], None, p["gender"])
        tables["patient_demographics"].append((i, "MANUAL", *demographics, 1, None))
        tables["patient_numbers"].append((i, p["number"], "MANUAL", 120, None))
        tables["patient_addresses"].append((i, "MANUAL", p["postcode"], None))

    data_dir = write_tables(tmp_path, **tables)
    results = identity.probabilistic_patient_linkage(spark, data_dir).collect()
    person_by_record = {int(row.record_id): row.person_id for row in results}
    original_ids = range(0, len(people), 3)
    assert len(results) == len(people)
    assert sum(
        person_by_record[i] == person_by_record[i + 1] for i in original_ids
    ) >= 0.97 * len(original_ids)
    assert sum(
        person_by_record[i] == person_by_record[i + 2] for i in original_ids
    ) <= 0.02 * len(original_ids)
    assert len({person_by_record[i] for i in original_ids}) == len(original_ids)
    assert all(0.9 <= row.confidence <= 1 for row in results if row.linked_to)


def test_linkage_matches_responses_to_their_registrations(spark, sample_dir):
    results = identity.probabilistic_patient_linkage(spark, sample_dir).collect()
    person_by_patient = {
        r.patient_id: r.person_id for r in results if r.record_type == "registration"
    }
    matches = [
        r.person_id == person_by_patient.get(r.patient_id)
        for r in results
        if r.record_type == "trace"
    ]
    assert sum(matches) >= 0.93 * len(matches)
    assert len(set(person_by_patient.values())) >= 0.9 * len(person_by_patient)

    # Some people have many registrations, so detect false merges by birth date, not cluster size.
    birth_dates_sql = f"""
        select patient_id, list(date_of_birth) from ({build_statement("manual_demographics")})
        where date_of_birth > date '1900-01-01' group by patient_id
    """
    birth_dates_by_person = defaultdict(list)
    for patient_id, birth_dates in (
        connect_duckdb(sample_dir).sql(birth_dates_sql).fetchall()
    ):
        birth_dates_by_person[person_by_patient[patient_id]].append(set(birth_dates))
    merged_clusters = [
        birth_dates
        for birth_dates in birth_dates_by_person.values()
        if len(birth_dates) > 1
    ]
    assert len(merged_clusters) > 30
    assert sum(
        bool(set.intersection(*birth_dates)) for birth_dates in merged_clusters
    ) >= 0.9 * len(merged_clusters)
