"""Query plan properties that matter at cluster scale, checked on small inputs."""

import re
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    lit,
    spark_partition_id,
)

from rollcall.files.scratch import stage
from rollcall.layouts import SNAPSHOT_VALUES
from rollcall.operators import crowds, joins, responses
from rollcall.operators.crowds import Suspects
from rollcall.operators.extract import (
    get_current_rows,
    build_extract,
    get_latest_postcodes,
)
from rollcall.operators.findings import list_findings
from rollcall.operators.matching import get_last_snapshot_rows, match_responses
from rollcall.operators.ordering import build_sorted_runs
from rollcall.queries.common import load_all_matched, load_latest_matched
from rollcall.sources.archive import Archive
from rollcall.tables import Registry
from tests.support import (
    RECEIVED_AT,
    BATCH,
    to_multiset,
    final_plan,
    make_df,
    collect_plan_metrics,
    make_response_record,
    make_response_lines,
    make_response_file_name,
    count_shuffled_rows,
    make_snapshot_row,
    spy_on,
)
from tests.worked_example import REGISTRY


def make_large_response_file(spark, num_rows, partitions):
    """Build response file lines in which every third record belongs to patient 0."""
    line = format_string(
        make_response_record("%s", gender="2"), expr("string(if(id % 3 = 0, 0, id))")
    )
    return spark.range(num_rows, numPartitions=partitions).select(
        lit(make_response_file_name()).alias("file_name"),
        col("id").alias("line_no"),
        lit(RECEIVED_AT).alias("received_at"),
        line.alias("line"),
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_all_rules_share_one_scan_and_parse_without_python_udfs(spark, sample_dir):
    plan = final_plan(list_findings(load_all_matched(spark, sample_dir)))
    assert plan.count("FileScan") == 2
    assert plan.count("from_csv") == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_extract_reads_all_national_numbers_in_one_scan(spark, sample_dir):
    plan = final_plan(build_extract(Registry.read(spark, sample_dir)))
    assert len(re.findall(r"FileScan parquet \[patient_id#\w+,number#", plan)) == 1


def test_latest_batch_filter_is_pushed_down_to_both_scans(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(load_latest_matched(spark, sample_dir).select("gender"))
    assert "StringContains(file_name,registry_audit_file_" in plan
    assert "EqualTo(batch_date," in plan
    assert "hospital" not in plan


def test_hot_keys_are_reduced_before_any_shuffle(spark, sample_dir):
    last_rows_df = get_last_snapshot_rows(Archive(spark, sample_dir).snapshots())
    for plan in map(
        final_plan, [last_rows_df, build_extract(Registry.read(spark, sample_dir))]
    ):
        # Plans print top down, so each scan feeds the last Exchange printed before it.
        *plan_segments, _ = plan.split("FileScan")
        assert plan_segments
        for segment in plan_segments:
            exchange_child = segment.rpartition("Exchange")[2].splitlines()[1]
            assert re.search("Aggregate|GroupLimit.*Partial", exchange_child)


@pytest.mark.usefixtures("spread_out")
def test_skew_join_splits_hot_key_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    snapshots = make_df(
        spark, "audit_snapshots", [make_snapshot_row(n, str(n)) for n in range(9)]
    )
    findings = list_findings(
        match_responses(make_large_response_file(spark, 30_002, 8), snapshots)
    )
    last_lines = findings.groupBy("patient_id", "batch_date").agg(
        F.max("line_no"), count("*")
    )
    assert "skew=true" in final_plan(last_lines)
    assert last_lines.filter("patient_id = '0'").first()[2:] == (30_000, 10_000)


@pytest.mark.usefixtures("spread_out")
def test_single_file_is_parsed_and_sorted_in_parallel(spark):
    lines = stage(make_large_response_file(spark, 40_000, partitions=1))
    assert (
        max_partition_fraction(build_sorted_runs(lines, ["file_name", "line_no"]))
        < 0.25
    )
    if spark.sparkContext.defaultParallelism > 2:
        assert max_partition_fraction(responses.parse_responses(lines)) < 0.4


@pytest.mark.usefixtures("spread_out")
def test_join_over_broadcast_limit_shuffles_with_same_result(
    spark, awkward_dir, monkeypatch
):
    broadcast_df = list_findings(load_all_matched(spark, awkward_dir))
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 3)
    shuffled_df = list_findings(load_all_matched(spark, awkward_dir))
    assert "Broadcast" in final_plan(broadcast_df)
    assert "Broadcast" not in final_plan(shuffled_df)
    assert to_multiset(broadcast_df) == to_multiset(shuffled_df)


def test_skewed_patient_numbers_are_spread_across_partitions(spark):
    base_registry = Registry.load(lambda name: make_df(spark, name, REGISTRY[name]))
    skewed_numbers = spark.range(200_002).selectExpr(
        "2L", "'n' || id", "'MANUAL'", "if(id < 200000, 122L, 120L)", "null"
    )
    other_numbers = base_registry.patient_numbers.filter(
        "patient_id <> 2 or number_group_id not in (120, 122)"
    )
    skewed_registry = replace(
        base_registry, patient_numbers=other_numbers.union(skewed_numbers)
    )
    extract_df = build_extract(skewed_registry)
    assert max_partition_fraction(extract_df) < 0.25

    expected = []
    for row in build_extract(
        replace(base_registry, patient_numbers=other_numbers)
    ).collect():
        if row.patient_id != 2:
            expected.append(row)
            continue
        for nhs_no in ("n200000", "n200001"):
            expected += [
                (2, nhs_no, row.chi_no, f"n{n}", *row[4:]) for n in range(200_000)
            ]
    assert Counter(zip(*extract_df.toArrow().to_pydict().values())) == Counter(expected)
    current_df = (
        get_current_rows(skewed_registry)
        .filter("patient_id = '2'")
        .select("nhs_no", "hsc_no")
    )
    assert current_df.collect() == [("n200001", "n99999")]


@pytest.mark.usefixtures("spread_out")
def test_skewed_postcode_ties_are_spread_across_partitions(spark):
    base_registry = Registry.load(lambda name: make_df(spark, name, REGISTRY[name]))
    modified_date_expr = (
        "if(id < 200000, timestamp_ntz'2030-01-01', timestamp_ntz'2029-01-01')"
    )
    skewed_addresses = spark.range(260_000).selectExpr(
        "1L", "'MANUAL'", "'p' || id", modified_date_expr
    )
    addresses = base_registry.patient_addresses.union(skewed_addresses).union(
        skewed_addresses
    )
    postcodes = get_latest_postcodes(addresses)
    assert max_partition_fraction(postcodes) < 0.25
    group_limit_nodes = [
        node
        for node in collect_plan_metrics(postcodes)
        if node[0] == "WindowGroupLimit"
    ]
    assert group_limit_nodes and all(
        metrics["numOutputRows"] < 5_000 for _, _, metrics in group_limit_nodes
    )

    other_postcodes = to_multiset(
        get_latest_postcodes(base_registry.patient_addresses).filter("patient_id <> 1")
    )
    actual = Counter(zip(*postcodes.toArrow().to_pydict().values()))
    assert actual == other_postcodes + Counter((1, f"p{n}") for n in range(200_000))
    assert (
        max_partition_fraction(
            build_extract(replace(base_registry, patient_addresses=addresses))
        )
        < 0.25
    )


def test_hot_keys_are_detected_from_one_summary_per_partition(spark):
    patient_id_expr = "case when id % 3 = 0 then 7 when id % 1500 = 1 then 8 when id % 5 > 0 then -id end"
    df = spark.range(400_000, numPartitions=4).selectExpr(
        f"{patient_id_expr} as patient_id"
    )
    with spy_on(crowds, "checkpoint") as checkpoint_spy:
        assert to_multiset(Suspects.among(df).ids) == to_multiset([(7,), (8,)])
    nodes = collect_plan_metrics(checkpoint_spy.mock_calls[0].args[0])
    assert [
        node[2]["shuffleRecordsWritten"] for node in nodes if node[0] == "Exchange"
    ] == [4]
    assert not Suspects.among(df.filter("coalesce(patient_id, 0) <= 0"))


def test_hot_key_candidate_with_duplicate_rows_does_not_change_extract(spark):
    base_registry = Registry.load(lambda name: make_df(spark, name, REGISTRY[name]))
    old_addresses = [
        (2, "MANUAL", f"old {n}", datetime(2001, 1, 1 + n % 9)) for n in range(50)
    ]
    duplicated_tables = {name: REGISTRY[name] * 30 for name in REGISTRY}
    duplicated_tables["patient_addresses"] += old_addresses
    skewed_registry = Registry.load(
        lambda name: make_df(spark, name, duplicated_tables[name]).coalesce(1)
    )
    assert Suspects.among(skewed_registry.patient_addresses)
    assert to_multiset(build_extract(skewed_registry)) == to_multiset(
        build_extract(base_registry)
    )


@pytest.mark.usefixtures("spread_out")
def test_small_late_file_shuffles_only_matching_snapshot_rows(spark):
    value_exprs = (f"string(id) as {name}" for name in SNAPSHOT_VALUES)
    batch_date_expr = f"date'{BATCH}' - int(id % 2)"
    patient_id_expr = "string(id div 2 % 20000)"
    snapshots = spark.range(120_000).selectExpr(
        f"{batch_date_expr} as batch_date",
        "id as line_no",
        f"{patient_id_expr} as patient_id",
        *value_exprs,
    )
    late_lines = make_response_lines(
        [
            *(make_response_record(str(patient_id)) for patient_id in range(8)),
            make_response_record("007"),
            "M1",
        ]
    )
    matched_df = match_responses(
        make_df(spark, "response_lines", late_lines), snapshots
    )
    assert to_multiset(matched_df.select("patient_id", "hospital")) == to_multiset(
        (str(patient_id), str(80_000 + 2 * patient_id)) for patient_id in range(8)
    )
    assert 8 <= max(count_shuffled_rows(matched_df, "hospital")) <= 3 * 8


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_BLOCKS", 100)
    probe_df = spark.range(100_000).selectExpr(
        "string(id) as name", "if(id = 5, null, id % 7) as kind"
    )
    build_df = probe_df.filter("name < 3200")
    filtered_df = joins.apply_bloom_filter(probe_df, build_df, ["name", "kind"])
    assert to_multiset(filtered_df.filter("name < 3200")) == to_multiset(build_df)
    assert filtered_df.count() < 3_200 + 100_000 / 30
