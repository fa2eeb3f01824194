"""Tests for what extraction persists to the store. Credentials and truncated bodies are synthetic."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from shelfsync.extract.bookmarks import bookmark_table
from shelfsync.jobs import commerce, incremental, platform
from shelfsync.settings import EXAMPLE_SETTINGS
from shelfsync.sources.csv_files import read_csv
from tests.examples import order, make_response
from tests.support import (
    get_file_mtimes,
    rows_of,
    collect_sorted_values,
    write_tables,
    read_run_output,
)

NEXT_DAY_SETTINGS = replace(
    EXAMPLE_SETTINGS, run_time=EXAMPLE_SETTINGS.run_time + timedelta(days=1)
)
FLOW = {"tenant_id": "7", "flow_id": "f"}
PASSWORD = "made-up-password"


def make_flow_responses(**overrides):
    return [
        make_response("tenants", [7], **overrides),
        make_response("linked_flows", {"id": "f"}, tenant_id="7", **overrides),
    ]


def test_commerce_run_quarantines_failures_and_never_rewinds_bookmark(
    spark, tmp_path, store
):
    links_stream = "product_supplier_agreements"
    first_dir = write_tables(
        tmp_path / "first",
        commerce_responses=[
            make_response(
                "products",
                [{"productNumber": "P", "createDate": "2025-07-02T00:00:00"}],
            ),
            make_response("suppliers", '{"SupplierList": ['),
            make_response(links_stream, "refused", http_status=400),
            make_response(
                links_stream,
                "down",
                call_kind="fallback",
                record_key="P",
                http_status=500,
            ),
            make_response("customer_orders", [{"orderNumber": "O"}]),
        ],
    )
    report_df = commerce.extract_commerce_run(
        spark, first_dir, EXAMPLE_SETTINGS, store.root
    )
    assert report_df.count() == 9
    quarantined_df = spark.read.parquet(f"{store.root}/tables/commerce_replies").filter(
        "outcome != 'good'"
    )
    assert collect_sorted_values(quarantined_df, "outcome") == [
        "failed",
        "failed",
        "malformed",
    ]
    assert collect_sorted_values(
        read_run_output(spark, store.root, f"incomplete/{links_stream}"),
        "product_number",
    ) == ["P"]
    incomplete_df = read_run_output(spark, store.root, "incomplete/customer_orders")
    assert collect_sorted_values(incomplete_df, "order_number") == ["O"]

    mtimes_before = get_file_mtimes(store.root)
    commerce.extract_commerce_run(spark, first_dir, EXAMPLE_SETTINGS, store.root)
    assert get_file_mtimes(store.root) == mtimes_before

    older_response = make_response(
        "products", [{"productNumber": "Q", "createDate": "2020-01-01T00:00:00"}]
    )
    second_dir = write_tables(tmp_path / "second", commerce_responses=[older_response])
    report_df = commerce.extract_commerce_run(
        spark, second_dir, NEXT_DAY_SETTINGS, store.root
    )
    assert collect_sorted_values(report_df.filter("records > 0"), "bookmark") == [
        datetime(2025, 7, 2, tzinfo=UTC)
    ]


def test_later_platform_runs_merge_into_the_same_tables(spark, tmp_path, store):
    job_listings = [
        [{"job_id": "a", "start_time": "2025-07-02T00:00:00Z"}, {"job_id": "b"}],
        {"job_id": "b", "status": "COMPLETED", "tenant_id": "someone else"},
    ]
    for run_no, (settings, jobs) in enumerate(
        zip((EXAMPLE_SETTINGS, NEXT_DAY_SETTINGS), job_listings)
    ):
        responses = [
            *make_flow_responses(extract_id=run_no),
            make_response("jobs", jobs, extract_id=run_no, **FLOW),
        ]
        data_dir = write_tables(tmp_path / str(run_no), platform_responses=responses)
        history_df = platform.extract_job_history(spark, data_dir, settings, store.root)
    job_statuses = collect_sorted_values(history_df, "tenant_id", "job_id", "status")
    assert job_statuses == [("7", "a", None), ("7", "b", "COMPLETED")]
    assert collect_sorted_values(bookmark_table(store).read(), "bookmark") == [
        datetime(2025, 7, 2, tzinfo=UTC)
    ]


def test_credentials_are_persisted_only_when_enabled(spark, tmp_path):
    responses = [
        *make_flow_responses(),
        make_response(
            "tenant_config", {"apiCredentials": {"password": PASSWORD}}, tenant_id="7"
        ),
        make_response(
            "linked_sources",
            [{"tap": "shop", "config": {"password": PASSWORD}}],
            **FLOW,
        ),
    ]
    data_dir = write_tables(tmp_path, platform_responses=responses)

    def find_dirs_with_password(keep_credentials):
        root = tmp_path / f"store-{keep_credentials}"
        settings = replace(EXAMPLE_SETTINGS, keep_credentials=keep_credentials)
        platform.extract_platform_run(spark, data_dir, settings, str(root))
        files = root.rglob("*.parquet")
        return {
            f.parents[1].name
            for f in files
            if PASSWORD in str(pq.read_table(f).to_pylist())
        }

    assert not find_dirs_with_password(False)
    assert find_dirs_with_password(True) >= {"tenant_config", "linked_sources"}


def test_exported_connectors_round_trip_through_csv(spark, tmp_path, store_dir):
    label = ' a,"b"\r\nc\\ '
    connector = {
        "tap": "007",
        "label": label,
        "fieldMap": {"a": [1.5]},
        "isForked": True,
    }
    responses = [
        *make_flow_responses(),
        make_response("linked_sources", connector, **FLOW),
    ]
    data_dir = write_tables(tmp_path, platform_responses=responses)
    connectors_df = platform.extract_linked_connectors(
        spark, data_dir, EXAMPLE_SETTINGS, store_dir
    )
    (export_path,) = Path(store_dir).rglob("linked_sources.csv")
    columns = ("connector", "label", "field_map", "is_forked")
    for df in (connectors_df, read_csv(spark, str(export_path))):
        assert collect_sorted_values(df, *columns) == [
            ("007", label, '{"a":[1.5]}', "true")
        ]


def test_scalar_bookmark_gets_replication_key_and_unrecognized_state_is_ignored(
    spark, tmp_path
):
    responses = [
        make_response("tenants", ["7"]),
        make_response("linked_flows", [{"id": "f"}, {"flow_id": "g"}], tenant_id="7"),
        make_response(
            "source_state", {"bookmarks": {"products": "2025-05-01T00:00:00Z"}}, **FLOW
        ),
        make_response("source_state", {"some_flag": True}, tenant_id="7", flow_id="g"),
    ]
    catalog = [{"stream_name": "products", "replication_key": "createDate"}]
    data_dir = write_tables(
        tmp_path, platform_responses=responses, stream_bookmarks=catalog
    )
    assert rows_of(incremental.normalize_bookmarks(spark, data_dir)) == [
        {
            **FLOW,
            **catalog[0],
            "form": "scalar",
            "replication_key_value": "2025-05-01T00:00:00Z",
        }
    ]


def test_stream_without_bookmark_is_read_from_start_date(spark, tmp_path):
    orders = [
        order("O", change_date=f"2025-06-0{day}T00:00:00Z") for day in range(1, 6)
    ]
    settings = replace(
        EXAMPLE_SETTINGS, start_date="2025-06-02", end_date="2025-06-04T02:00:00+02:00"
    )
    data_dir = write_tables(tmp_path, customer_orders=orders)
    change_dates = collect_sorted_values(
        incremental.incremental_slice(spark, data_dir, settings), "change_date"
    )
    assert [timestamp.day for timestamp in change_dates] == [2, 3, 4]
