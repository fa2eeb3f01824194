"""Test that streaming results are independent of batch size, arrival order and batch retries."""

import json
from datetime import UTC, datetime
from functools import partial
from inspect import signature
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from shelfsync.__main__ import JOBS
from shelfsync.delivery.targets import confirm_all
from shelfsync.jobs.inputs import open_snapshots
from shelfsync.plans.entities import (
    BUY_ORDER_LINES,
    BUY_ORDERS,
    PRODUCTS,
    RECEIPT_LINES,
)
from shelfsync.plans.snapshots import SnapshotStore
from shelfsync.settings import EXAMPLE_SETTINGS
from shelfsync.sources.tables import read_table, watch_table
from shelfsync.streaming.extraction import OrdersWithDetails, ReportLines
from shelfsync.streaming.live_tables import (
    DailyReportCounts,
    DeliveryStatus,
    LatestAvailability,
)
from shelfsync.streaming.replay import replay
from shelfsync.streaming.sync import DeliveringSync, MirrorSync, ResponseSync
from tests.examples import (
    make_product,
    make_purchase_order,
    make_target_reply,
    make_snapshot_row,
)
from tests.model import NONDETERMINISTIC_COLUMNS, get_reference_model, sync
from tests.model.values import group_by, pick
from tests.support import (
    assert_same_rows,
    load_tables,
    rows_of,
    sample_dir,
    collect_sorted_values,
    write_table,
    write_tables,
    read_run_output,
)

ORDER_INDEPENDENT_JOBS = {
    "stream_extract_report_rows": (
        "commerce_responses",
        partial(ReportLines, settings=EXAMPLE_SETTINGS),
    ),
    "stream_order_details": ("commerce_responses", OrdersWithDetails),
    "stream_latest_availability": (
        "product_availability",
        partial(LatestAvailability, settings=EXAMPLE_SETTINGS),
    ),
    "stream_daily_report_counts": ("reports_order_rows", DailyReportCounts),
    "stream_delivery_status": ("target_replies", DeliveryStatus),
}
ORDER_DEPENDENT_JOBS = {
    "stream_sync_products": "products",
    "stream_sync_sell_orders": "customer_orders",
    "stream_sync_purchases": "purchase_orders",
}


def read_written_changes(store, entity):
    change_dirs = Path(store.path("batches")).glob(f"*/{entity.name}/kind=changes")
    return store.spark.read.parquet(*map(str, change_dirs))


def crashing(job):
    """Patch the job to fail after merging a batch, before Spark commits it to the checkpoint."""
    original_merge = job.merge

    def merge_then_fail(batch_df, batch_id):
        original_merge(batch_df, batch_id)
        raise ConnectionError

    job.merge = merge_then_fail
    return job


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_out_of_order_rows_and_batch_retry_do_not_affect_results(
    spark, hostile_dir, store, name
):
    table_name, make_job = ORDER_INDEPENDENT_JOBS[name]
    source_df = read_table(spark, hostile_dir, table_name)
    landing_dir = f"{store.root}/landing"
    source_df.filter("_metadata.row_index % 2 = 0").write.parquet(
        f"{landing_dir}/first"
    )
    make_job(store).start(
        watch_table(spark, landing_dir, table_name)
    ).awaitTermination()
    source_df.filter("_metadata.row_index % 2 = 1").write.parquet(
        f"{landing_dir}/second"
    )
    with pytest.raises(StreamingQueryException):
        crashing(make_job(store)).start(
            watch_table(spark, landing_dir, table_name)
        ).awaitTermination()
    make_job(store).start(
        watch_table(spark, landing_dir, table_name)
    ).awaitTermination()

    expected = get_reference_model(name)(load_tables(hostile_dir))
    assert_same_rows(rows_of(make_job(store).table().select(*expected[0])), expected)


def test_micro_batch_changes_match_sequential_runs_per_extraction(
    spark, hostile_dir, store
):
    job = MirrorSync(
        store, BUY_ORDERS.stream, open_snapshots(store, hostile_dir), EXAMPLE_SETTINGS
    )
    replay(job, hostile_dir, "purchase_orders", "extract_id", instalments=3)
    tables = load_tables(hostile_dir)
    expected = group_by(
        sync.sync_purchases_sequentially(tables, sync.snapshots(tables)), "entity"
    )
    for entity in (BUY_ORDERS, BUY_ORDER_LINES, RECEIPT_LINES):
        columns = ("extract_id", "remote_id", "op", *entity.compared)
        assert_same_rows(
            rows_of(read_written_changes(store, entity).select(*columns)),
            [pick(change, " ".join(columns)) for change in expected[entity.name,]],
        )


@pytest.mark.parametrize("instalments", [1, 3])
def test_child_records_reference_new_ids_after_order_is_reopened(
    spark, tmp_path, store, instalments
):
    order_versions = [
        {"shipped_date": "2025-06-05T00:00:00Z"},
        {"status": "Cancelled"},
        {},
    ]
    data_dir = write_tables(
        tmp_path,
        purchase_orders=[
            make_purchase_order("PO", 1, "P", extract_id=i, **fields)
            for i, fields in enumerate(order_versions)
        ],
        entity_snapshots=[
            make_snapshot_row("products", "P", 1),
            make_snapshot_row("suppliers", "1", 1),
        ],
    )

    def make_job():
        return MirrorSync(
            store, BUY_ORDERS.stream, open_snapshots(store, data_dir), EXAMPLE_SETTINGS
        )

    with pytest.raises(StreamingQueryException):
        replay(
            crashing(make_job()), data_dir, "purchase_orders", "extract_id", instalments
        )
    snapshot_df = replay(
        make_job(), data_dir, "purchase_orders", "extract_id", instalments
    )

    line, buy_order, receipt = sorted(
        rows_of(snapshot_df), key=lambda row: row["entity"]
    )
    assert line["buy_order_id"] == buy_order["target_id"]
    assert receipt["buy_order_line_id"] == line["target_id"]
    assert receipt["occurred"].day == 5
    for entity in (BUY_ORDERS, BUY_ORDER_LINES, RECEIPT_LINES):
        changes = read_written_changes(store, entity).collect()
        assert sorted(change.op for change in changes) == ["create", "create", "delete"]
        assert (
            len({change.target_id for change in changes if change.op == "create"}) == 2
        )


@pytest.mark.parametrize("name", [*ORDER_DEPENDENT_JOBS, *ORDER_INDEPENDENT_JOBS])
def test_incremental_run_matches_full_run(spark, tmp_path, store_dir, name):
    tables = load_tables(sample_dir())
    job = JOBS[name]
    if table_name := ORDER_DEPENDENT_JOBS.get(name):
        initial_rows = [row for row in tables[table_name] if row["extract_id"] <= 4]
    else:
        table_name = ORDER_INDEPENDENT_JOBS[name][0]
        initial_rows = tables[table_name][: len(tables[table_name]) * 3 // 4 : 2]
    job_kwargs = (
        {"settings": EXAMPLE_SETTINGS}
        if "settings" in signature(job).parameters
        else {}
    )
    job(
        spark,
        write_tables(tmp_path, **tables | {table_name: initial_rows}),
        store_dir=store_dir,
        **job_kwargs,
    )
    result_df = job(spark, sample_dir(), store_dir=store_dir, **job_kwargs)
    assert_same_rows(
        rows_of(result_df.drop(*NONDETERMINISTIC_COLUMNS.get(name, ()))),
        get_reference_model(name)(tables),
    )


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS)
def test_snapshot_with_late_rows_matches_full_run(
    spark, hostile_dir, tmp_path, store_dir, name
):
    tables = load_tables(hostile_dir)
    table_name = ORDER_DEPENDENT_JOBS[name]
    initial_rows = [row for row in tables[table_name] if row["src_seq"] % 3]
    JOBS[name](
        spark,
        write_tables(tmp_path, **tables | {table_name: initial_rows}),
        EXAMPLE_SETTINGS,
        store_dir,
    )
    result_df = JOBS[name](spark, hostile_dir, EXAMPLE_SETTINGS, store_dir)
    assert_same_rows(
        rows_of(result_df.drop(*NONDETERMINISTIC_COLUMNS.get(name, ()))),
        get_reference_model(name)(tables),
    )


def test_late_rows_emit_only_deltas_and_preserve_ids_unless_recreated(
    spark, tmp_path, store
):
    catalog = [
        make_snapshot_row("products", "P", 1),
        *(make_snapshot_row("suppliers", str(i), i) for i in (1, 2)),
    ]
    late_rows = [
        make_purchase_order("same", 2, "P", extract_id=0),
        make_purchase_order("earlier", 1, "P", create_date="2025-01-01T00:00:00Z"),
        make_purchase_order("rebooked", 2, "P"),
        make_purchase_order("undated", 1, "P", create_date=None),
    ]
    initial_rows = [
        make_purchase_order(row["purchase_number"], 1, "P") for row in late_rows
    ]

    def run_sync(rows, wrap_job=lambda job: job):
        data_dir = write_tables(
            tmp_path, purchase_orders=rows, entity_snapshots=catalog
        )
        job = wrap_job(
            MirrorSync(
                store,
                BUY_ORDERS.stream,
                open_snapshots(store, data_dir),
                EXAMPLE_SETTINGS,
            )
        )
        snapshot_df = replay(
            job, data_dir, "purchase_orders", "extract_id", instalments=1
        )
        return {row["remote_id"]: row for row in rows_of(snapshot_df)}

    before = run_sync(initial_rows)
    with pytest.raises(StreamingQueryException):
        run_sync(initial_rows + late_rows, crashing)
    after = run_sync(initial_rows + late_rows)

    corrections_df = read_run_output(
        spark, store.root, "batches/1/corrections/buyOrders/kind=changes"
    )
    assert collect_sorted_values(corrections_df, "remote_id", "op") == [
        ("earlier", "update"),
        ("rebooked", "create"),
        ("rebooked", "delete"),
        ("undated", "delete"),
    ]
    recreated_keys = {
        key
        for key, row in after.items()
        if row["target_id"] != before[key]["target_id"]
    }
    assert recreated_keys == {"rebooked", "rebooked-10", "RL-rebooked-10"}
    assert before.keys() - after.keys() == {"undated", "undated-10", "RL-undated-10"}
    for key in ("same", "earlier", "rebooked"):
        assert after[f"{key}-10"]["buy_order_id"] == after[key]["target_id"]
        assert (
            after[f"RL-{key}-10"]["buy_order_line_id"]
            == after[f"{key}-10"]["target_id"]
        )


def test_delivering_sync_does_not_overwrite_newer_records_with_late_rows(
    spark, tmp_path, store
):
    job = DeliveringSync(
        store,
        PRODUCTS.stream,
        SnapshotStore(store),
        EXAMPLE_SETTINGS,
        lambda _: confirm_all,
    )
    initial_rows = [make_product("P", extract_id=2, product_name="New")]
    for late_rows in ([], [make_product("P", product_name="Old"), make_product("Q")]):
        snapshot_df = replay(
            job,
            write_tables(tmp_path, products=initial_rows + late_rows),
            "products",
            "extract_id",
        )
    assert collect_sorted_values(snapshot_df, "remote_id", "name") == [
        ("P", "New"),
        ("Q", "Mug"),
    ]


def test_sync_of_out_of_order_responses_matches_full_runs(spark, tmp_path, store):
    tables = load_tables(sample_dir("sf0.01"))
    shuffled = Random(1).sample(
        tables["commerce_responses"], len(tables["commerce_responses"])
    )
    response_batches = [shuffled[0::2], shuffled[1::2] + shuffled[:20]]

    def process_available_responses(wrap_job=lambda job: job):
        snapshots = open_snapshots(store, sample_dir("sf0.01"))
        job = wrap_job(
            ResponseSync(
                store, str(tmp_path), snapshots, EXAMPLE_SETTINGS, lambda _: confirm_all
            )
        )
        job.start(
            watch_table(spark, f"{tmp_path}/in", "commerce_responses")
        ).awaitTermination()
        return job.table()

    write_table(tmp_path / "in/0.parquet", "commerce_responses", response_batches[0])
    process_available_responses()
    write_table(tmp_path / "in/1.parquet", "commerce_responses", response_batches[1])
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        process_available_responses(crashing)
    actual_by_entity = group_by(rows_of(process_available_responses()), "entity")
    for entity, expected_records in sync.snapshots_after(
        tables, response_batches
    ).items():
        select_fields = partial(pick, names=f"remote_id {sync.COMPARED_FIELDS[entity]}")
        assert_same_rows(
            map(select_fields, actual_by_entity[entity,]),
            map(select_fields, expected_records.values()),
        )


def test_backlog_is_split_into_micro_batches(spark, tmp_path, store):
    for i in range(2):
        write_table(
            tmp_path / f"in/{i}.parquet",
            "target_replies",
            [make_target_reply("a", "b", "POST", 500)],
        )
    job = DeliveryStatus(store)
    query = job.start(
        watch_table(spark, f"{tmp_path}/in", "target_replies", files_per_batch=1)
    )
    query.awaitTermination()
    assert (len(query.recentProgress), job.table().first().attempts) == (2, 2)


def test_live_stream_sets_request_timestamp_to_current_time(spark, tmp_path, store):
    write_table(tmp_path / "in/0.parquet", "products", [make_product("P")])
    started_at = datetime.now(UTC).replace(microsecond=0)
    job = DeliveringSync(
        store,
        PRODUCTS.stream,
        SnapshotStore(store),
        EXAMPLE_SETTINGS,
        lambda _: confirm_all,
    )
    query = job.start(
        watch_table(spark, f"{tmp_path}/in", "products"), every="1 second"
    )
    query.processAllAvailable()
    query.stop()
    payload = json.loads(
        read_run_output(spark, store.root, "outbox/products").first().payload
    )
    synced_at = datetime.fromisoformat(
        payload["data"]["attributes"]["remoteDataSyncedToDate"]
    )
    assert started_at <= synced_at <= datetime.now(UTC)
