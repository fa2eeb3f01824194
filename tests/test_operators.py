"""Test the generic DataFrame operators against plain Python reference results."""

from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import pairwise
from random import Random
from statistics import median

from shelfsync.functions.sql import BOOLEAN, INTEGER, TEXT
from shelfsync.operators.columns import conform_to_schema, flatten
from shelfsync.operators.components import connected_components
from shelfsync.operators.frames import (
    coalesce_to_splits,
    literal_frame,
    repartition_if_small,
)
from shelfsync.operators.merge import key_delta
from shelfsync.operators.ordering import exact_median, number_rows, assign_unused_ids
from shelfsync.reports.job_health import find_failure_streaks
from tests.model.platform import compute_failure_streaks
from tests.support import assert_same_rows, rows_of, collect_sorted_values

_NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_only_small_tables_are_repartitioned_and_coalesced(spark, store, configure):
    df = spark.range(0, 2_000, 1, 1)
    assert (
        repartition_if_small(df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    stored_df = store.publish("dealt", repartition_if_small(df))
    assert coalesce_to_splits(stored_df).rdd.getNumPartitions() == 1
    assert sorted(collect_sorted_values(coalesce_to_splits(stored_df), "id")) == list(
        range(2_000)
    )
    configure({"spark.sql.files.openCostInBytes": "0"})
    assert (
        coalesce_to_splits(stored_df) is stored_df
        and repartition_if_small(stored_df) is stored_df
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark, store, configure):
    configure(_NO_COALESCING)
    df = spark.range(5000).selectExpr("id % 3 AS band", "id * id AS arrival")
    numbered_df = number_rows(
        df, ["band", "arrival"], "no", partial(store.publish, "sorted")
    )
    sorted_rows = sorted(numbered_df.collect())
    assert [row.no for row in sorted_rows] == list(range(1, 5001))


def test_assigned_ids_are_unique_and_independent_of_partitioning(spark):
    input_dfs = (spark.range(40000), spark.range(40000).repartition(3))
    ids, repartitioned_ids = (
        dict(assign_unused_ids(df, ["id"], "new", 99).collect()) for df in input_dfs
    )
    assert ids == repartitioned_ids
    assert len(set(ids.values())) == 40000
    assert min(ids.values()) > 99


def test_exact_median_matches_python_median(spark):
    rng = Random(1)
    groups = {
        key: rng.choices(range(-20, 60), k=rng.randint(1, 12)) for key in range(60)
    }
    df = literal_frame(
        spark, ["key", "value"], ((k, v) for k, vs in groups.items() for v in vs)
    )
    medians = dict(exact_median(df, ["key"], "value", bin_width=7).collect())
    assert medians == {key: median(values) for key, values in groups.items()}


def test_connected_components_converges_quickly_on_chain_exceeding_task_memory(
    spark, store
):
    chain = Random(1).sample(range(600), 600)
    edges = [*pairwise(chain), *((1000 + spoke, 2000) for spoke in range(100))]
    edges_df = literal_frame(spark, ["root", "node"], map(sorted, edges))
    steps = []

    def materialize_step(step, df):
        steps.append(step)
        return store.publish(step, df)

    roots = dict(
        connected_components(edges_df, materialize_step, task_memory=20).collect()
    )
    expected = dict.fromkeys(range(1, 600), 0) | dict.fromkeys(
        [*range(1001, 1100), 2000], 1000
    )
    assert roots == expected
    assert len(steps) < 25


def test_failure_streaks_span_time_buckets(spark):
    rng = Random(1)
    start = datetime(2025, 7, 1, tzinfo=UTC)
    statuses = ["COMPLETED", "SYNC_FAILED", "EXPORT_FAILED", "RUNNING", None]
    jobs = [
        {
            "tenant_id": rng.choice("aab"),
            "flow_id": "flow",
            "job_id": f"job-{i}",
            "status": rng.choice(statuses),
            "start_time": start + timedelta(minutes=int(rng.expovariate(1 / 60))),
            "tap": "shop",
            "duration": "1",
        }
        for i in range(600)
    ]
    history_df = literal_frame(spark, list(jobs[0]), (job.values() for job in jobs))
    assert_same_rows(
        rows_of(find_failure_streaks(history_df)), compute_failure_streaks(jobs)
    )


def test_key_delta_keeps_keys_that_occur_exactly_once(spark):
    snapshot_df = literal_frame(spark, ["key"], zip(["both", "gone"]))
    incoming_df = literal_frame(spark, ["key"], zip(["both", "new", "twice", "twice"]))
    delta_df = key_delta(snapshot_df, incoming_df, ["key"])
    assert collect_sorted_values(delta_df, "key", "side") == [
        ("gone", "snapshot"),
        ("new", "incoming"),
    ]


def test_conform_to_schema_distinguishes_missing_column_from_null_value(spark):
    source_df = spark.sql(
        "SELECT '12.0' AS STOCKLEVEL, string(NULL) AS title, 'false' AS enabled_"
    )
    schema = {"stock_level": INTEGER, "name": TEXT, "enabled": BOOLEAN}
    conformed_df = conform_to_schema(
        source_df, schema, {"Title": "name"}, {"name": "Unnamed", "enabled": True}
    )
    assert rows_of(conformed_df) == [{"stock_level": 12, "name": None, "enabled": True}]


def test_flatten_serializes_nested_values_as_json(spark):
    df = spark.sql(
        "SELECT array(named_struct('a', 1)) AS list, true AS flag, 'x' AS text"
    )
    assert rows_of(flatten(df)) == [{"list": '[{"a":1}]', "flag": "true", "text": "x"}]
