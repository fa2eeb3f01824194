"""Tests for backlog persistence across runs and the number of scans it needs. All data is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfsync.delivery.backlog import Backlog
from shelfsync.delivery.run import SyncRun
from shelfsync.delivery.targets import confirm_all
from shelfsync.plans.entities import PRODUCTS, SUPPLIER_PRODUCTS
from shelfsync.plans.snapshots import SnapshotStore
from shelfsync.sources import streams
from shelfsync.sources.streams import AGREEMENTS, LINKS
from shelfsync.sources.tables import read_table
from shelfsync.storage.store import Store
from tests.examples import make_agreement, day, make_link, make_product
from tests.support import collect_sorted_values, write_table


def refuse_links(entity, requests, snapshot):
    responses_df = confirm_all(entity, requests, snapshot)
    return responses_df.limit(0) if entity is SUPPLIER_PRODUCTS else responses_df


@pytest.fixture
def staged(spark, tmp_path_factory):
    def stage_rows(stream, rows):
        staging_dir = tmp_path_factory.mktemp("staged")
        write_table(Path(staging_dir, f"{stream.name}.parquet"), stream.name, rows)
        return read_table(spark, str(staging_dir), stream.name)

    return stage_rows


@pytest.fixture
def sync(spark, store, staged):
    def run_daily_sync(day_number, links, products=(), agreements=()):
        rows_by_stream = {
            streams.PRODUCTS: products,
            AGREEMENTS: agreements,
            LINKS: links,
        }
        staged_dfs = {
            stream: staged(stream, rows_by_stream[stream]) for stream in rows_by_stream
        }
        run_store = Store(spark, store.root, "sync", day(day_number).run_id)
        run = SyncRun(
            run_store,
            staged_dfs,
            SnapshotStore(run_store),
            refuse_links,
            day(day_number),
            incremental=True,
        )
        run.run()
        return run

    return run_daily_sync


def collect_link_backlog(run):
    columns = ("product_number", "extract_id", "is_carried", "is_waiting")
    return collect_sorted_values(run.backlogs[LINKS].rows(), *columns)


def test_keeps_one_row_per_pending_key_despite_duplicates_invalid_keys_and_empty_runs(
    sync,
):
    rejected_link = make_link("A", 1)
    orphan_link = make_link("B", 1)
    bad_key_links = [
        make_link(None, 1),
        make_link("", 1),
        make_link("nan", 1),
        make_link("A", None),
    ]
    links = [
        rejected_link,
        rejected_link,
        orphan_link,
        orphan_link,
        make_link("B", 1),
        make_link("C", 1),
        *bad_key_links,
    ]
    first_run = sync(1, links, [make_product("A")], [make_agreement(1)])
    expected_backlog = [
        ("A", 1, True, False),
        ("B", 1, False, True),
        ("C", 1, False, True),
    ]
    assert collect_link_backlog(first_run) == expected_backlog
    assert collect_link_backlog(sync(2, [])) == expected_backlog
    third_run = sync(
        3,
        [make_link("A", 1, extract_id=2), make_link(None, 1, extract_id=2)],
        [make_product("B")],
    )
    assert collect_link_backlog(third_run) == [
        ("A", 2, True, False),
        ("B", 1, True, False),
        expected_backlog[2],
    ]
    sent_df = third_run.sent().filter("entity = 'supplierProducts'")
    assert collect_sorted_values(sent_df, "remote_id", "carried") == [
        ("A_1", False),
        ("B_1", True),
    ]


def test_finds_pending_rows_in_single_scan(spark, store_dir, sync, staged):
    links = [make_link("A", 1), make_link("B", 1)]
    run = sync(1, links, [make_product("A")], [make_agreement(1)])
    read_count = spark.sparkContext.accumulator(0)

    def count_read(src_seq):
        read_count.add(1)
        return src_seq

    count_read_udf = F.udf(count_read, "bigint").asNondeterministic()
    planned_df = staged(LINKS, links).withColumn("src_seq", count_read_udf("src_seq"))
    other_store = Store(spark, f"{store_dir}-other")
    backlog = Backlog(other_store, LINKS, SnapshotStore(other_store))
    backlog.due()
    backlog.keep(planned_df, run.plans, run.outcomes)
    assert read_count.value == len(links)
    backlog_rows = collect_sorted_values(
        backlog.rows(), "product_number", "is_carried", "is_waiting"
    )
    assert backlog_rows == [("A", True, False), ("B", False, True)]


def test_next_run_materializes_join_of_backlog_and_new_rows(
    spark, store, sync, staged, capsys
):
    sync(
        1,
        [make_link("A", 1), make_link("B", 1)],
        [make_product("A"), make_product("B")],
        [make_agreement(1)],
    )
    next_run_store = Store(spark, store.root, "sync", day(2).run_id)
    incoming_df = staged(LINKS, [make_link("A", 1, extract_id=2)])
    merged_df = Backlog(next_run_store, LINKS, SnapshotStore(next_run_store)).added_to(
        incoming_df
    )
    merged_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert collect_sorted_values(merged_df, "product_number", "extract_id") == [
        ("A", 2),
        ("B", 1),
    ]


def test_parents_seen_in_first_run_are_not_looked_up_again(store, sync):
    run = sync(1, [make_link("B", 1)], [make_product("A")], [make_agreement(1)])
    last_seen = store.mark(f"parents_seen/{LINKS.name}/{PRODUCTS.name}")
    assert run.snapshots.table(PRODUCTS).changed_since(last_seen).isEmpty()
