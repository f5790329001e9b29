"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re
from collections import Counter
from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedwarden.contracts import LOANS
from feedwarden.operators import key_search
from feedwarden.operators.conform import conform_with_fix_labels
from feedwarden.operators.key_search import suggest_key
from feedwarden.operators.keys import add_key_count
from feedwarden.operators.ordering import add_running_totals
from feedwarden.operators.skew import join_lookup
from feedwarden.plans.metrics import compute_quality_metrics
from feedwarden.plans.release import validate_release
from feedwarden.plans.split import SplitTables
from feedwarden.queries import (
    comparison,
    drift,
    profiles,
    releases,
    rule_families,
    rules,
    values,
    verdicts,
)
from feedwarden.session import (
    WIDE_ROW_SETTINGS,
    apply_wide_row_settings,
    wide_row_settings,
)
from tests.samples import loan, make_raw_df, make_raw_table, collect_tuples, typed


@pytest.fixture
def plan_of(spark, usual_folder, as_if_large, capsys):
    def explain(query):
        query(spark, usual_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        rules.loan_rule_failures,
        comparison.snapshot_keys,
        comparison.match_records,
        comparison.probable_revisions,
        verdicts.lender_scorecard,
        verdicts.invoice_verdicts,
        profiles.column_profile,
        drift.null_shifts_by_lender,
    ],
)
def test_plan_has_no_python_udf_window_single_partition_broadcast_or_cross_join(
    plan_of, query
):
    assert not re.search(
        "Python|InArrow|Window|SinglePartition|Broadcast|Cartesian", plan_of(query)
    )


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (values.conform_loans, 0),
        (profiles.personal_data_leak_scan, 0),
        (comparison.field_change_log, 1),
    ],
)
def test_shuffle_count_is_minimal(plan_of, query, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(query), re.MULTILINE)) == shuffles
    )


@pytest.mark.parametrize(
    "query, tables",
    [
        (rules.rule_summary, 2),
        (verdicts.quality_gate, 2),
        (verdicts.split_by_release, 1),
        (rules.rule_trend, 1),
        (rules.rule_cooccurrence, 1),
    ],
)
def test_failure_counts_scan_each_table_once_without_joins(plan_of, query, tables):
    plan = plan_of(query)
    assert len(re.findall("ReadSchema", plan)) == tables and "Join" not in plan


def test_quality_metrics_read_each_raw_row_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    raw_df = make_raw_df(spark, [loan()] * 3)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    labeled_df = conform_with_fix_labels(
        raw_df.mapInArrow(count_rows, raw_df.schema), LOANS
    )
    assert (
        compute_quality_metrics(labeled_df, labeled_df, LOANS).collect()
        and rows_read.value == 6
    )


def test_unused_columns_are_pruned(plan_of):
    read_schemas = re.findall(
        "ReadSchema: (.*)", plan_of(rule_families.fiscal_year_failures)
    )
    assert read_schemas == [
        "struct<row_id:bigint,approvaldate:string,approvalfy:string>"
    ]


def test_hot_key_join_is_spread_across_partitions(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = spark.range(30_000).selectExpr(
        "id AS row_id", "if(id < 10000, NULL, id) AS key"
    )
    hot_key_counts_df = (
        add_key_count(df, ["key"])
        .groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key_count") == 10_000))
    )
    rows_per_partition = [count for _, count in hot_key_counts_df.collect()]
    assert sum(rows_per_partition) == 10_000 and max(rows_per_partition) < 2_000


def test_aqe_splits_remaining_skewed_partitions(spark, as_if_large, configure, capsys):
    configure(
        {
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(90_000).selectExpr(
        "id AS row_id", "nullif(id, id DIV 3 * 3) AS key", "sha1(string(id)) AS text"
    )
    counted_df = add_key_count(df, ["key"])
    assert sum(row.key_count == 30_000 for row in counted_df.collect()) == 30_000
    counted_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_parent_lookup_and_key_count_share_one_shuffle(
    spark, as_if_large, monkeypatch, capsys
):
    monkeypatch.setattr("feedwarden.operators.skew.BROADCAST_BYTES", -1)
    lines_df = spark.range(600).selectExpr(
        "id AS row_id", "id DIV 6 AS order_no", "id % 2 AS line_no", "hex(id) AS note"
    )
    orders_df = spark.range(90).selectExpr("id AS order_no", "'clean' AS parent")
    counted_df = add_key_count(
        join_lookup(lines_df, orders_df, ["order_no"], "left"),
        ["order_no", "line_no"],
        wide=True,
    )
    counted_df.explain("formatted")
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange\nInput .*note#",
                capsys.readouterr().out,
                re.MULTILINE,
            )
        )
        == 1
    )
    expected = [(i, "clean" if i < 540 else None, 3) for i in range(600)]
    assert collect_tuples(counted_df, "row_id", "parent", "key_count") == expected


@pytest.mark.parametrize("broadcast_bytes", [1024, -1])
def test_hot_keys_among_many_duplicate_keys_are_joined_and_counted_exactly(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("feedwarden.operators.skew.BROADCAST_BYTES", broadcast_bytes)
    df, parents_df = _make_skewed_join_inputs(spark)
    counted_df = add_key_count(
        join_lookup(df, parents_df, ["key"], "left"), ["key"], wide=True
    )
    result_df = counted_df.groupBy("key_count", F.col("parent") == F.col("key")).count()
    expected = {
        (10_000, None, 10_000),
        (10_000, True, 10_000),
        (2, True, 4_000),
        (2, None, 6_000),
    }
    assert set(map(tuple, result_df.collect())) == expected


def test_hot_keys_among_many_duplicate_keys_are_spread_across_partitions(
    spark, as_if_large, configure, monkeypatch
):
    monkeypatch.setattr("feedwarden.operators.skew.BROADCAST_BYTES", 1024)
    configure({"spark.sql.shuffle.partitions": "16"})
    df, parents_df = _make_skewed_join_inputs(spark)
    for result_df in (
        join_lookup(df, parents_df, ["key"], "left"),
        add_key_count(df, ["key"], wide=True),
    ):
        rows_per_partition = Counter(
            row.task
            for row in result_df.withColumn("task", F.spark_partition_id()).collect()
        )
        assert (
            rows_per_partition.total() == 30_000
            and max(rows_per_partition.values()) < 4_000
        )


def _make_skewed_join_inputs(spark):
    key_expr = "CASE WHEN id >= 20000 THEN id DIV 2 WHEN id >= 10000 THEN 7 END AS key"
    parents_df = spark.range(12_000).selectExpr("int(id) AS key", "id AS parent")
    return spark.range(30_000).selectExpr("id AS row_id", key_expr), parents_df


def test_wide_row_settings_are_opt_in(spark, usual_folder, configure):
    configure(WIDE_ROW_SETTINGS)
    for key in WIDE_ROW_SETTINGS:
        spark.conf.unset(key)
    original_conf = spark.conf.getAll
    values.conform_loans(spark, usual_folder)
    assert spark.conf.getAll == original_conf
    apply_wide_row_settings(spark)
    assert {key: spark.conf.get(key) for key in WIDE_ROW_SETTINGS} == WIDE_ROW_SETTINGS


@pytest.fixture
def plain_session(spark, configure):
    configure(WIDE_ROW_SETTINGS)
    for key in WIDE_ROW_SETTINGS:
        spark.conf.unset(key)
    return spark


@pytest.fixture
def tables_written(spark, monkeypatch):
    """Record the columns, row count and active codegen method size limit for each Parquet write."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        original_write(writer, path)
        df = spark.read.parquet(path)
        writes.append(
            (
                df.columns,
                df.count(),
                spark.conf.get("spark.sql.codegen.hugeMethodLimit"),
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


def test_validation_limits_codegen_method_size_and_restores_config(
    plain_session, tables_written, tmp_path
):
    original_conf = plain_session.conf.getAll
    validate_release(
        plain_session, LOANS, make_raw_df(plain_session, [loan()]), str(tmp_path)
    )
    assert {limit for _, _, limit in tables_written} == {
        "8000"
    } and plain_session.conf.getAll == original_conf


def test_publishing_limits_codegen_method_size_and_restores_config(
    plain_session, tables_written, tmp_path
):
    original_conf = plain_session.conf.getAll
    SplitTables(plain_session, str(tmp_path)).publish(
        typed(plain_session, [loan()]), LOANS
    )
    assert {limit for _, _, limit in tables_written} == {
        "8000"
    } and plain_session.conf.getAll == original_conf


def test_every_publish_to_same_folder_limits_codegen_method_size(
    plain_session, tables_written, tmp_path
):
    pq.write_table(make_raw_table([loan()]), tmp_path / "loans_previous.parquet")
    pq.write_table(make_raw_table([loan()] * 2), tmp_path / "loans_current.parquet")
    runs_df = releases.publish_newest_release(plain_session, str(tmp_path))
    assert collect_tuples(runs_df, "run_no", "clean_rows", "flagged_rows") == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 2, 2),
    ]
    assert {limit for columns, _, limit in tables_written if "row_id" in columns} == {
        "8000"
    }


def test_conform_with_fix_labels_uses_single_projection(spark, tmp_path, capsys):
    pq.write_table(make_raw_table([loan()]), tmp_path / "loans.parquet")
    conform_with_fix_labels(spark.read.parquet(str(tmp_path)), LOANS).explain(
        "formatted"
    )
    assert (
        len(re.findall(r"^\(\d+\) Project", capsys.readouterr().out, re.MULTILINE)) == 1
    )


def test_wide_row_settings_persist_until_last_context_exits_and_preserve_user_config(
    plain_session,
):
    propagation_key, limit_key = WIDE_ROW_SETTINGS
    conf = plain_session.conf
    conf.set(propagation_key, "true")
    with ExitStack() as outer_stack:
        outer_stack.enter_context(wide_row_settings(plain_session))
        with wide_row_settings(plain_session):
            outer_stack.close()
            assert (conf.get(propagation_key), conf.get(limit_key)) == ("true", "8000")
    assert (conf.get(propagation_key, None), conf.get(limit_key, None)) == (
        "true",
        None,
    )


def test_key_search_prunes_matched_rows_when_step_matches_most_rows(
    spark, tables_written
):
    df = spark.range(100).selectExpr(
        "id AS row_id",
        "if(id < 70, id, NULL) AS a",
        "if(id BETWEEN 70 AND 89, string(id), NULL) AS b",
        "if(id BETWEEN 90 AND 96, double(id), NULL) AS c",
        "if(id > 96, id, NULL) AS d",
    )
    assert collect_tuples(suggest_key(df, df, list("abcd"))) == [
        (1, "a", 70),
        (2, "b", 90),
        (3, "c", 97),
        (4, "d", 100),
    ]
    assert [count for columns, count, _ in tables_written if "row_id" in columns] == [
        200,
        60,
        20,
        6,
    ]


def test_matching_carries_raw_text_only_when_it_differs_from_formatted_value(
    spark, monkeypatch
):
    carried_values = []
    original_match = key_search.match_records

    def spy_match_records(previous, current, key, carry):
        carried_values.extend(
            set(*collect_tuples(df, *carry)) for df in (previous, current)
        )
        return original_match(previous, current, key, carry)

    monkeypatch.setattr(key_search, "match_records", spy_match_records)
    key_search.normalization_match_gain(
        make_raw_df(spark, [loan(borrower_zip="5401")]),
        make_raw_df(spark, [loan()]),
        LOANS,
    )
    assert carried_values == [{None, "5401"}, {None}]


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    df = spark.range(1, 201).selectExpr("id", "id AS n", "id > 150 AS late")
    expected = [
        (i, sum(range(151 if i > 150 else 1, i + 1)), 8775 if i > 150 else 11325)
        for i in range(1, 201)
    ]
    assert (
        collect_tuples(
            add_running_totals(df, ["id"], ["n"], ["late"]), "id", "n_so_far", "n_total"
        )
        == expected
    )


@pytest.mark.parametrize(
    "query", [rules.rule_cooccurrence, profiles.personal_data_leak_scan]
)
def test_wide_predicates_run_with_default_spark_config(
    spark, usual_folder, configure, query
):
    spark_defaults = {
        "spark.sql.constraintPropagation.enabled": "true",
        "spark.sql.codegen.hugeMethodLimit": "65535",
    }
    configure(spark_defaults)
    apply_wide_row_settings(spark)
    assert {key: spark.conf.get(key) for key in WIDE_ROW_SETTINGS} == spark_defaults
    assert query(spark, usual_folder).collect()
