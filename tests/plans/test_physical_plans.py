"""Test physical plan properties that determine job performance on large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gleanmill.operators import (
    apply_changes,
    build_history,
    funnel,
    item_pairs,
    sum_subtrees,
)
from gleanmill.operators.agreement import count_candidate_matches
from gleanmill.plans.accounts.changes import SNAPSHOT_COLUMNS, current_accounts
from gleanmill.plans.activity import events, journeys, trends
from gleanmill.plans.orders.demand import pivot_units_by_month
from gleanmill.plans.pages.content import deduplicate_fetched_pages
from gleanmill.plans.payments.monitoring import feed_outages
from gleanmill.plans.payments.settlement import reconcile_payments_with_orders
from gleanmill.plans.sales.quality import profile_orders, validate_line_items
from gleanmill.plans.warehouse.join_keys import SOURCES, discover_join_keys
from gleanmill.scratch import materialize
from gleanmill.session import temporary_settings
from gleanmill.sources import read_table, spread
from tests.support import with_read_counter, executed_plan, collect_rows


def find_plan_nodes(df, pattern):
    """Return details of the physical plan nodes of ``df`` whose type matches regex ``pattern``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        block
        for block in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {pattern}", block)
    ]


@pytest.mark.parametrize(
    ("job", "unread", "pushed"),
    [
        (journeys.sessionize_activity, "props", "IsNotNull(account_id)"),
        (trends.hourly_event_trend, "props", "IsNotNull(ts)"),
        (feed_outages, "raw", "IsNotNull(received_at)"),
        (pivot_units_by_month, "delivery", "IsNotNull(order_lines)"),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, sample_dir, job, unread, pushed
):
    (scan,) = [
        node
        for node in find_plan_nodes(job(spark, sample_dir), "Scan")
        if ".parquet" in node
    ]
    assert f"{unread}:" not in scan
    assert pushed in scan


@pytest.mark.parametrize(
    ("job", "text"),
    [
        (deduplicate_fetched_pages, "html"),
        (events.enrich_activity, "props"),
        (events.discover_json_fields, "props"),
        (reconcile_payments_with_orders, "raw"),
    ],
)
def test_hash_shuffles_exclude_large_text_columns(spark, sample_dir, job, text):
    exchanges = find_plan_nodes(job(spark, sample_dir), "Exchange")
    hash_exchanges = [node for node in exchanges if "hashpartitioning" in node]
    assert hash_exchanges and not any(f"{text}#" in node for node in hash_exchanges)


def test_filters_on_parsed_fields_do_not_reparse(spark, sample_dir):
    plan = find_plan_nodes(reconcile_payments_with_orders(spark, sample_dir), "")
    (parse_node,) = [
        node for node in plan if "from_json(" in node or "from_xml(" in node
    ]
    # Two of the from_json calls are the fallback for records that the first call rejects.
    assert (parse_node.count("from_json("), parse_node.count("from_xml(")) == (3, 1)


def test_small_change_log_uses_broadcast_joins(spark, sample_dir):
    accounts = read_table(spark, sample_dir, "accounts").select(*SNAPSHOT_COLUMNS)
    changes = read_table(spark, sample_dir, "account_changes")
    current = apply_changes(
        accounts, changes, ["account_id"], "seq", "op", few_changes=True
    )
    joins = find_plan_nodes(current, r"\w+Join")
    assert joins and all("BroadcastHashJoin" in node for node in joins)


def test_input_with_enough_files_is_not_repartitioned(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(0, 10 * cores, numPartitions=cores).write.parquet(f"{tmp_path}/table")
    assert not find_plan_nodes(
        spread(spark.read.parquet(f"{tmp_path}/table")), "Exchange"
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (validate_line_items, {"lineitem": 3, "orders": 1, "part": 1}),
        (profile_orders, {"orders": 2}),
        (current_accounts, {"accounts": 1, "account_changes": 1}),
        (discover_join_keys, dict.fromkeys(SOURCES, 1)),
    ],
)
def test_jobs_avoid_redundant_source_scans(spark, sample_dir, job, scans):
    plan = "".join(find_plan_nodes(job(spark, sample_dir), "Scan"))
    assert Counter(re.findall(r"(\w+)\.parquet\]", plan)) == scans


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which half of the rows share one key."""
    key = F.when(F.col("id") % 2 == 1, F.col("id") % 40).otherwise(0).alias("key")
    return spark.range(2000).select(
        key, F.col("id").alias("time"), (F.col("id") % 5).alias("kind")
    )


@pytest.mark.usefixtures("as_if_large")
def test_multi_step_funnel_reads_input_once(hot_rows):
    df, get_read_count = with_read_counter(hot_rows)
    counts = funnel(df, [], "key", "time", "kind", {f"step_{i}": i for i in range(5)})
    assert (collect_rows(counts), get_read_count()) == ([(5, 1, 1, 1, 1)], 1)


@pytest.mark.usefixtures("as_if_large")
def test_history_reads_skewed_input_only_to_count_sample_and_scan(hot_rows):
    df, get_read_count = with_read_counter(hot_rows)
    assert len(build_history(df, ["key"], "time", ["kind"], "time").collect()) == 1020
    assert get_read_count() == 3


@pytest.fixture
def easily_skewed(spark, as_if_large):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.mark.usefixtures("easily_skewed")
def test_hot_item_triggers_skew_join(spark):
    baskets = spark.range(1, 20_000).withColumn("items", F.array(F.lit(0), "id"))
    assert "skew=true" in executed_plan(
        item_pairs(baskets, "id", "items", min_baskets=1)
    )


@pytest.mark.usefixtures("easily_skewed")
def test_oversized_bucket_triggers_skew_join(spark):
    columns = [
        "if(id % 10 > 0, 0, id) AS bucket",
        "3 AS agreeing",
        "id % 3 > 0 AS is_left",
        "id",
    ]
    assert "skew=true" in executed_plan(
        count_candidate_matches(spark.range(20_000).selectExpr(*columns))
    )


def test_rollup_iterations_keep_only_rows_with_an_ancestor(spark, monkeypatch):
    ancestors_per_iteration = []

    def materialize_spy(df):
        materialized = materialize(df)
        if "ancestor" in df.columns:
            ancestors_per_iteration.append(
                [row.ancestor for row in materialized.collect()]
            )
        return materialized

    monkeypatch.setattr("gleanmill.operators.hierarchy.materialize", materialize_spy)
    has_parent = F.col("id").between(1, 8)
    nodes = spark.range(1000).withColumn("parent", F.when(has_parent, F.col("id") - 1))
    assert sum_subtrees(nodes, "id", "parent", "id").count() == 1000
    assert [len(ancestors) for ancestors in ancestors_per_iteration] == [8, 7, 5, 1, 0]
    assert not any(None in ancestors for ancestors in ancestors_per_iteration)
