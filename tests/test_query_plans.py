"""Test the physical plan properties required to run at scale."""

import re
from functools import partial

import pytest

from shelfsync.__main__ import JOBS
from shelfsync.extract import commerce
from shelfsync.extract.replies import COMMERCE_CALL_KEY, get_latest_responses
from shelfsync.jobs.inputs import open_change_finder
from shelfsync.operators.frames import summarize, union_all
from shelfsync.operators.lookup import join_lookup
from shelfsync.plans.changes import ChangePlanner
from shelfsync.plans.diff import resolve_parent_ids
from shelfsync.plans.entities import ENTITIES, PRODUCTS
from shelfsync.plans.snapshots import SnapshotStore
from shelfsync.settings import EXAMPLE_SETTINGS
from shelfsync.sources.staged import get_current_rows
from shelfsync.sources.tables import read_table
from tests.examples import order, make_product
from tests.support import rows_of, sample_dir, collect_sorted_values, write_table

_UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|Broadcast|EvalPython|SinglePartition"
)


@pytest.fixture(autouse=True)
def as_if_nothing_were_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_change_detection_uses_partitioned_joins_without_python_udfs(
    store, plan_of, entity
):
    changes_df = open_change_finder(store, sample_dir(), EXAMPLE_SETTINGS).due(entity)
    assert not re.search(_UNSCALABLE_PLAN_PATTERN, plan_of(changes_df))


@pytest.mark.parametrize(
    "name",
    [
        "nest_sell_order_lines",
        "plan_report_days",
        "job_failure_streaks",
        "stale_bookmarks",
        "unresolved_references",
        "reconcile_target",
        "reconcile_report_rows",
        "snapshot_orphans",
    ],
)
def test_reports_do_not_force_broadcast_or_single_partition(spark, plan_of, name):
    assert not re.search(
        _UNSCALABLE_PLAN_PATTERN, plan_of(JOBS[name](spark, sample_dir()))
    )


def test_current_rows_uses_map_side_deduplication_and_column_pruning(spark, plan_of):
    products_df = read_table(spark, sample_dir(), "products")
    plan = plan_of(get_current_rows(PRODUCTS.stream, products_df).select("cost"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "warehouse_stock" not in plan


def test_snapshot_diff_reuses_deduplication_shuffle(store, plan_of):
    plan = plan_of(
        open_change_finder(store, sample_dir(), EXAMPLE_SETTINGS).due(PRODUCTS)
    )
    assert plan.count("Exchange") == 2
    assert plan.count('"whole":true') == 1, "the stock list is parsed more than once"


def test_small_increment_filters_snapshot_scan_with_broadcast_semi_join(
    spark, store, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    snapshots = SnapshotStore(
        store, read_table(spark, sample_dir("sf0.1"), "entity_snapshots")
    )
    staged_dfs = {PRODUCTS.stream: read_table(spark, sample_dir(), "products")}
    plan = plan_of(
        ChangePlanner(
            store, staged_dfs, snapshots, EXAMPLE_SETTINGS, incremental=True
        ).due(PRODUCTS)
    )
    node_patterns = (
        "BroadcastHashJoin.*LeftSemi",
        "Project",
        "Filter",
        "FileScan.*entity_snapshots",
    )
    assert re.search(r".*\n.*".join(node_patterns), plan)


def test_bookmark_filters_are_pushed_down(spark, plan_of):
    plan = plan_of(JOBS["incremental_slice"](spark, sample_dir()))
    assert (
        len(re.findall(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(change_date", plan))
        == 2
    )


def test_bookmarks_prune_day_partitions_with_string_timestamps(
    spark, tmp_path, plan_of
):
    timestamps = [
        "2025-06-01T23:30:00-02:00",
        "2025-06-02T00:30:00+02:00",
        "2025-07-01T00:00:00Z",
        "x",
    ]
    orders = [
        order(str(i), change_date=timestamp, src_seq=i)
        for i, timestamp in enumerate(timestamps)
    ]
    bookmark = {
        "stream_name": "customer_orders",
        "replication_key_value": "2025-06-02T00:00:00Z",
    }
    write_table(
        tmp_path / "customer_orders.parquet/0.parquet", "customer_orders", orders
    )
    write_table(tmp_path / "stream_bookmarks.parquet", "stream_bookmarks", [bookmark])
    job_args = (spark, str(tmp_path), EXAMPLE_SETTINGS, f"{tmp_path}/store")
    days = collect_sorted_values(
        JOBS["partition_staged_tables"](*job_args), "string(change_day)"
    )
    assert days == ["2025-06-01", "2025-06-02", "2025-07-01", None]

    incremental_df = JOBS["incremental_slice"](*job_args)
    (scan,) = re.findall(r"FileScan.*", plan_of(incremental_df))
    assert re.search(
        r"PartitionFilters: .*change_day#\d+ >= 2025-06-02.* <= 2025-06-30", scan
    )
    assert [row["src_seq"] for row in rows_of(incremental_df)] == [0]
    write_table(
        tmp_path / "customer_orders.parquet/1.parquet",
        "customer_orders",
        [order("later")],
    )
    assert JOBS["incremental_slice"](*job_args).count() == 2


@pytest.fixture
def large_snapshots(spark, store, configure):
    """Return a snapshot store whose product snapshot spans several buckets and has one patch."""
    configure({"spark.sql.files.maxPartitionBytes": "100k"})
    snapshots = SnapshotStore(store)
    ids_df = spark.range(30_000).selectExpr(
        "md5(string(id)) AS remote_id", "id AS target_id"
    )
    for label, df in {"all": ids_df, "patch": ids_df.limit(5)}.items():
        snapshots.adopt(
            PRODUCTS, union_all([snapshots.read(PRODUCTS).limit(0), df]), label
        )
    return snapshots


def count_scanned_files(df, directory):
    """Count the files under a directory that the DataFrame's scans would read."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    matching_scans = (scan for scan in scans if directory in scan.toString())
    return sum(
        scan.selectedPartitions().totalNumberOfFiles() for scan in matching_scans
    )


def test_small_batch_prunes_snapshot_buckets(spark, tmp_path, store, large_snapshots):
    write_table(tmp_path / "products.parquet", "products", [make_product("P")])
    staged_dfs = {PRODUCTS.stream: read_table(spark, str(tmp_path), "products")}
    changes_df = ChangePlanner(
        store, staged_dfs, large_snapshots, EXAMPLE_SETTINGS, incremental=True
    ).due(PRODUCTS)
    assert count_scanned_files(large_snapshots.read(PRODUCTS), "-full-") >= 8
    assert (
        count_scanned_files(changes_df, "-full-"),
        collect_sorted_values(changes_df, "op"),
    ) == (1, ["create"])


@pytest.mark.parametrize("incremental", [False, True])
def test_large_batch_does_not_shuffle_snapshot(
    spark, store, large_snapshots, incremental
):
    staged_dfs = {PRODUCTS.stream: read_table(spark, sample_dir("sf0.1"), "products")}
    changes_df = ChangePlanner(
        store, staged_dfs, large_snapshots, EXAMPLE_SETTINGS, incremental
    ).due(PRODUCTS)

    def find_exchanges(node):
        children = (node.children().apply(i) for i in range(node.children().size()))
        child_exchanges = [
            exchange for child in children for exchange in find_exchanges(child)
        ]
        return [node.toString()] if node.nodeName() == "Exchange" else child_exchanges

    plan = changes_df._jdf.queryExecution().executedPlan().executedPlan()
    assert "-full-" in plan.toString() and not any(
        "-full-" in subtree for subtree in find_exchanges(plan)
    )


def test_hot_parent_key_triggers_skew_join_with_bucketed_snapshot(
    spark, plan_of, large_snapshots
):
    key_expr = "md5(string(if(id % 3 = 0, 0, id))) AS product_key"
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        key_expr, "md5(string(id)) AS x"
    )
    joined_df = resolve_parent_ids(skewed_df, PRODUCTS, large_snapshots.read(PRODUCTS))
    assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("join", ["to an aggregate", "to a snapshot"])
@pytest.mark.parametrize("forced", ["true", "false"])
def test_hot_key_triggers_skew_join(spark, plan_of, configure, join, forced):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": forced})
    key_expr = "string(if(id % 3 = 0, 0, id))"
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        f"{key_expr} AS product_key", "md5(string(id)) AS x"
    )
    if join == "to an aggregate":
        joined_df = join_lookup(
            skewed_df,
            summarize(skewed_df, "product_key", n="count(*)"),
            ["product_key"],
        )
    else:
        snapshot_df = spark.range(100_000).selectExpr(
            "string(id) AS remote_id", "id AS target_id"
        )
        joined_df = resolve_parent_ids(skewed_df, PRODUCTS, snapshot_df)
    assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in plan_of(joined_df)


def get_shuffled_columns(df):
    """Return the input column names of all Exchange nodes in the physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


def test_extraction_shuffles_parsed_fields_but_not_response_bodies(
    spark, store, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    configure({"spark.sql.files.openCostInBytes": "1"})
    responses_df = read_table(spark, sample_dir("sf0.01"), "commerce_responses")
    latest_df = get_latest_responses(
        responses_df, COMMERCE_CALL_KEY, partial(store.publish, "superseded")
    )
    assert not get_shuffled_columns(commerce.report_rows(latest_df, EXAMPLE_SETTINGS))
    for extract in (
        commerce.products,
        commerce.customer_orders,
        commerce.purchase_orders,
    ):
        columns = get_shuffled_columns(extract(latest_df, EXAMPLE_SETTINGS))
        assert "extract_id" in columns and not columns & {"body", "doc"}


def test_job_reports_read_materialized_hierarchy_instead_of_response_bodies(
    spark, plan_of
):
    assert "platform_responses" not in plan_of(
        JOBS["job_health_daily"](spark, sample_dir())
    )
    assert (
        plan_of(JOBS["stale_bookmarks"](spark, sample_dir())).count(
            "platform_responses"
        )
        == 1
    )
