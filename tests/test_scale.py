"""Tests that query plans scale to large tables and skewed keys are distributed across tasks."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date
from threading import Event

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from ledgerflow.operators import graphs, joins
from ledgerflow.operators.claims import resolve_claims_in_order
from ledgerflow.operators.intervals import temporal_left_join
from ledgerflow.operators.key_filter import KeyBloomFilter
from ledgerflow.operators.skew import HotKeys, get_shuffle_partitions, spread_over
from ledgerflow.operators.versions import build_timeline
from ledgerflow.plans import job_runs, postings, rates, statements, turnover
from ledgerflow.queries.catalog import discover_queries
from ledgerflow.schemas import Versioning
from ledgerflow.session import in_background
from ledgerflow.sources import scratch
from tests.example_bank import JANUARY
from tests.helpers import to_multiset

READ_ONLY_MODULES = ("controls", "ledger", "ledger_steps", "operations")
UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def largest_task_share(df):
    partition_sizes = Counter(
        df.select("*", spark_partition_id()).toArrow().columns[-1].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_reports_avoid_python_udfs_and_cross_joins(spark, sample_folder, plan_of):
    for name, query in discover_queries().items():
        if query.__module__.rpartition(".")[2] in READ_ONLY_MODULES:
            assert not re.search(
                UNSCALABLE_OPERATOR_PATTERN, plan_of(query(spark, sample_folder))
            ), name


def test_turnover_uses_single_scan_with_predicate_pushdown_and_column_pruning(
    bank, plan_of
):
    plan = plan_of(turnover.compute_daily_turnover(bank, JANUARY))
    (scan,) = re.findall(r"PushedFilters: .*\nReadSchema: .*credit_account_rk.*", plan)
    assert "GreaterThanOrEqual(oper_date,2020-01-01)" in scan
    assert "received_at" not in scan


def test_spread_over_splits_scans_and_restores_config_on_error(spark, tmp_path):
    path = str(tmp_path / "rows")
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    spark.range(0, num_tasks, 1, num_tasks).write.parquet(path)
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), spread_over(spark, num_tasks):
        assert spark.read.parquet(path).rdd.getNumPartitions() == num_tasks
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_concurrent_spread_over_contexts_restore_config(spark):
    original_conf = spark.conf.getAll
    worker_entered = Event()
    main_exited = Event()

    def run_worker():
        with spread_over(spark, 50):
            worker_entered.set()
            main_exited.wait()
            return get_shuffle_partitions(spark)

    main_context = spread_over(spark, 100)
    main_context.__enter__()
    with in_background(spark, [run_worker]) as (future,):
        worker_entered.wait(timeout=0.5)
        main_context.__exit__(None, None, None)
        main_exited.set()
    assert future.result() == 50
    assert spark.conf.getAll == original_conf


def test_top_accounts_applies_partial_limit_before_shuffle(bank, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(turnover.get_top_accounts(bank))
    )


@pytest.mark.parametrize(("row_count", "is_broadcast"), [(10, True), (11, False)])
def test_broadcast_if_small_respects_row_threshold(
    spark, as_if_large, monkeypatch, plan_of, row_count, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    joined_df = spark.range(99).join(
        joins.broadcast_if_small(spark.range(row_count)), "id"
    )
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


def test_temporal_join_skips_broadcast_when_split_intervals_exceed_threshold(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1000)
    nested_intervals_df = spark.range(100).selectExpr(
        "id DIV 100 AS key",
        "date_from_unix_date(int(-id)) AS valid_from",
        "date_from_unix_date(int(id)) AS valid_to",
    )
    left_df = nested_intervals_df.where("valid_from = valid_to")
    joined_df = temporal_left_join(
        left_df, nested_intervals_df, "key", HotKeys(left_df, ["key"])
    )
    assert re.search(r"\) SortMergeJoin\nLeft keys .*piece", plan_of(joined_df))
    assert joined_df.count() == 100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    fact_df = spark.range(300).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(100).selectExpr(
        "int(nullif(id DIV 2, 7)) AS key", "id AS value"
    )
    assert HotKeys(fact_df, ["key"])
    assert to_multiset(
        joins.salted_join(fact_df, lookup_df, ["key"], how)
    ) == to_multiset(fact_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("words", [1, 1024])
def test_bloom_filter_splits_rows_without_shuffle_or_false_negatives(
    spark, as_if_large, plan_of, words
):
    df = spark.range(600).selectExpr("int(nullif(id DIV 2, 7)) AS key", "id")
    matching_df = df.where("key % 10 = 0 OR key IS NULL")
    bloom_filter = KeyBloomFilter(
        matching_df.selectExpr("bigint(key) AS key"), "key", words
    )
    accepted_df = bloom_filter.accepted(df)
    rejected_df = bloom_filter.rejected(df)
    assert to_multiset(matching_df) <= to_multiset(accepted_df) < to_multiset(df)
    assert to_multiset(accepted_df) + to_multiset(rejected_df) == to_multiset(df)
    assert "hashpartitioning" not in plan_of(accepted_df.union(rejected_df))


def test_sampling_detects_hot_keys_in_large_table(spark, monkeypatch):
    monkeypatch.setattr("ledgerflow.operators.skew._SAMPLE_BYTES", 1)
    df = spark.range(3_000_000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    hot_df = df.where(HotKeys(df, ["key"]).condition)
    assert hot_df.where("key = -1").count() == 1_000_000
    assert hot_df.count() < 1_100_000


def test_left_join_handles_skew_on_both_sides(spark, as_if_large):
    left_df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, 1, nullif(id, 7)) AS key", "id"
    )
    right_df = spark.range(600).selectExpr(
        "IF(id % 2 = 0, 2, id) AS key", "id AS value"
    )
    left_hot_keys = HotKeys(left_df, ["key"])
    right_hot_keys = HotKeys(right_df, ["key"])
    joined_df = joins.many_to_many_left_join(
        left_df, right_df, ["key"], left_hot_keys, right_hot_keys
    )
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", "left"))
    assert largest_task_share(joined_df) < 0.15


def test_duplicate_postings_are_distributed_across_tasks(
    spark, as_if_large, configure, bank
):
    configure({"spark.sql.shuffle.partitions": "32"})
    skewed_accounts_df = spark.range(0, 20_000, 1, 40).selectExpr(
        "IF(id % 2 = 0, 1, id) AS account"
    )
    skewed_postings_df = skewed_accounts_df.selectExpr(
        "DATE'2020-01-02' AS oper_date",
        "account AS credit_account_rk",
        "account AS debit_account_rk",
        "CAST(1 AS decimal(23,8)) AS credit_amount",
        "credit_amount AS debit_amount",
        "TIMESTAMP_NTZ'2020-01-02 00:00:00' AS received_at",
    )
    detail = replace(bank, postings=skewed_postings_df)
    assert largest_task_share(postings.convert_legs_to_roubles(detail)) < 0.1
    assert (
        largest_task_share(statements.build_account_statements(detail, JANUARY.eve))
        < 0.1
    )


def test_single_process_log_is_distributed_across_tasks(spark, as_if_large):
    log_df = spark.range(4000).selectExpr(
        "id AS log_id",
        "'load' AS process_name",
        "TIMESTAMP_NTZ'2020-01-02 00:00:00' AS start_time",
        "'SUCCESS' AS status",
        "IF(id % 10 = 9, 1, 100) AS rows_processed",
    )
    anomalies_df = job_runs.find_volume_anomalies(log_df)
    assert anomalies_df.count() == 400
    assert largest_task_share(anomalies_df) < 0.5


def test_build_timeline_handles_deeply_nested_versions_of_single_key(spark):
    num_versions = 20_000
    versions_df = spark.range(num_versions).selectExpr(
        "1 AS key",
        "id AS value",
        "date_from_unix_date(int(id)) AS first",
        f"date_from_unix_date(int({2 * num_versions - 2} - id)) AS last",
    )
    timeline_df = build_timeline(
        versions_df, Versioning("key", "first", "last"), ["value"]
    )
    epoch_days_df = timeline_df.selectExpr(
        "unix_date(valid_from)", "unix_date(valid_to)", "value"
    )
    assert to_multiset(epoch_days_df) == Counter(
        (day, day, min(day, 2 * num_versions - 2 - day))
        for day in range(2 * num_versions - 1)
    )


def test_posting_with_mistyped_year_is_converted_with_one_extra_rate_row(bank):
    open_ended_rates_df = bank.rates.withColumn(
        "data_actual_end_date", lit(date(9999, 12, 31))
    )
    accounts_df = bank.accounts.withColumn(
        "data_actual_end_date", lit(date(9999, 12, 31))
    )
    mistyped_date = date(8018, 1, 2)
    mistyped_df = bank.postings.where("debit_account_rk = 2").withColumn(
        "oper_date", lit(mistyped_date)
    )
    detail = replace(
        bank,
        rates=open_ended_rates_df,
        accounts=accounts_df,
        postings=bank.postings.union(mistyped_df),
    )
    period = postings.get_posting_period(detail.postings)
    assert rates.get_daily_rates(open_ended_rates_df, period).count() == 4
    assert (mistyped_date, 2, 0, 0, 2, 125) in to_multiset(
        turnover.compute_daily_turnover(detail, period)
    )


def test_lookup_exceeding_broadcast_byte_threshold_is_salted(
    spark, as_if_large, monkeypatch, plan_of
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5000)
    fact_df = spark.range(3000).selectExpr("IF(id % 2 = 0, 1, id) AS key", "id")
    lookup_df = spark.range(10).selectExpr("id AS key", "repeat('x', 1000) AS text")
    joined_df = joins.look_up(fact_df, lookup_df, ["key"])
    assert "BroadcastHashJoin" not in plan_of(joined_df)
    assert largest_task_share(joined_df) < 0.3


def test_hot_keys_resolve_hash_bucket_collisions(spark, as_if_large):
    left_key, right_key = (
        row.id for row in spark.range(999).where("pmod(xxhash64(id), 64) = 0").take(2)
    )
    left_df, right_df = (
        spark.range(200).selectExpr(f"{key}L AS key", "id")
        for key in (left_key, right_key)
    )
    left_hot_keys = HotKeys(left_df, ["key"])
    right_hot_keys = HotKeys(right_df, ["key"])
    assert left_df.where(right_hot_keys.condition).count() == 200
    is_hot = right_hot_keys.apart_from(left_hot_keys).condition
    assert (left_df.where(is_hot).count(), right_df.where(is_hot).count()) == (0, 200)


def test_iterative_operators_keep_scratch_table_count_bounded(spark, monkeypatch):
    folders, peak_count, original_scratch_folder = [], 0, scratch.scratch_folder

    def track_scratch_folder(*args):
        nonlocal peak_count
        folders.append(original_scratch_folder(*args))
        peak_count = max(peak_count, sum(folder.exists() for folder in folders))
        return folders[-1]

    monkeypatch.setattr(scratch, "scratch_folder", track_scratch_folder)
    edges_df = spark.sql(
        "SELECT id source, id + 1 target, DATE'2020-01-01' day FROM range(20)"
    )
    assert graphs.earliest_arrivals(edges_df, spark.range(1).toDF("node")).count() == 20
    claims_df = edges_df.selectExpr("source", "explode(array(source, target)) AS item")
    assert to_multiset(resolve_claims_in_order(claims_df, "source", "item")) == Counter(
        (n,) for n in range(0, 20, 2)
    )
    assert peak_count <= 12 < len(folders) / 2
