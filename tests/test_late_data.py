"""Tests for pages, details, rows and parents that arrive after their extraction ends. All data is synthetic."""

import json
from functools import partial
from pathlib import Path
from random import Random

import pytest

from shelfsync.delivery.targets import confirm_all
from shelfsync.extract import bookmarks, upkeep
from shelfsync.extract.platform import JOBS, PLATFORM_STREAMS
from shelfsync.extract.platform_tables import PlatformTableLoader
from shelfsync.extract.staging import ResponseStager
from shelfsync.jobs import commerce, platform, sync
from shelfsync.operators.frames import empty_frame, literal_frame, union_all
from shelfsync.parallel import for_each
from shelfsync.plans import entities
from shelfsync.plans.snapshots import SnapshotStore
from shelfsync.sources.staged import rows_per_extraction
from shelfsync.sources.staged_tables import ARRIVAL_COLUMNS, StagedTables
from shelfsync.sources.streams import CUSTOMER_ORDERS, LINKS, PRODUCTS, STREAMS
from shelfsync.storage import batch_log
from shelfsync.storage.store import Store
from tests.examples import (
    MORNING,
    PRODUCTS_ONLY,
    make_agreement,
    day,
    make_link,
    settings_for_entities,
    make_product,
    make_response,
)
from tests.model import platform as platform_model
from tests.model import sync as sync_model
from tests.model.values import group_by
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    load_tables,
    rows_of,
    collect_sorted_values,
    write_table,
    write_tables,
    read_run_output,
)


@pytest.fixture
def land(tmp_path):
    """Provide a function that appends a file of rows to an input table and returns the data directory."""

    def append_rows(*rows, table="commerce_responses"):
        table_dir = tmp_path / "data" / f"{table}.parquet"
        write_table(
            table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows
        )
        return str(table_dir.parent)

    return append_rows


def make_product_page(extract_id, page_no, http_status=200, **names):
    records = [
        {"productNumber": number, "productName": names[number], "enabled": True}
        for number in names
    ]
    call_fields = {"extract_id": extract_id, "page_no": page_no}
    return make_response("products", records, http_status=http_status, **call_fields)


def make_order_page(*order_numbers, changed=MORNING, **overrides):
    records = [
        {"orderNumber": number, "orderDate": MORNING, "changeDate": changed}
        for number in order_numbers
    ]
    return make_response("customer_orders", records, **overrides)


def make_order_detail(order_number, **overrides):
    order_lines = [
        {"position": 1, "product": {"productNumber": "P"}, "salesData": {"quantity": 2}}
    ]
    call_fields = {"call_kind": "detail", "record_key": order_number}
    return make_response(
        "customer_orders", {"orderRows": order_lines}, **call_fields, **overrides
    )


def refuse_all(*asked):
    return confirm_all(*asked).limit(0)


def read_product_names(store):
    return dict(
        collect_sorted_values(
            SnapshotStore(store).read(entities.PRODUCTS), "remote_id", "name"
        )
    )


def test_late_page_is_synced_without_overwriting_newer_rows(
    spark, land, store, monkeypatch
):
    monkeypatch.setattr(batch_log, "COMPACTED_SIZES", (2, 4))

    def run_sync(day_no, *pages):
        data_dir = land(*pages)
        settings = day(day_no, **PRODUCTS_ONLY)
        tables = StagedTables(
            Store(spark, store.root, "extract", settings.run_id), data_dir
        )
        stager = ResponseStager(tables, [PRODUCTS], settings)
        stager.stage(PRODUCTS)
        stager.finish()
        sync.sync_all_entities(spark, data_dir, settings, store.root, confirm_all)
        return read_product_names(store)

    out_of_order_page = make_product_page(2, 0, C="Listed first")
    initial_names = run_sync(
        1,
        make_product_page(1, 1, A="Old"),
        make_product_page(1, 2, 500),
        make_product_page(2, 1, A="New", C="Mug", D="New"),
    )
    assert initial_names == {"A": "New", "C": "Mug", "D": "New"}
    assert run_sync(2, make_product_page(1, 2, B="Late", D="Old")) == initial_names | {
        "B": "Late"
    }
    assert run_sync(3, out_of_order_page)["C"] == "Listed first"
    # An empty response supersedes the newer page, so its products fall back to their older rows.
    assert run_sync(4, make_product_page(2, 1)) == {
        "A": "Old",
        "B": "Late",
        "C": "Listed first",
        "D": "Old",
    }


def test_row_retracted_by_late_page_is_not_retried(spark, land, store):
    def run_sync(day_no, target, *pages):
        data_dir = land(*pages)
        settings = day(day_no, **PRODUCTS_ONLY)
        sync.run_scheduled_sync(spark, data_dir, settings, store.root, target)

    run_sync(1, refuse_all, make_product_page(1, 1, A="Mug", B="Mug"))
    run_sync(2, confirm_all, make_product_page(1, 1, A="Mug"))
    assert read_product_names(store) == {"A": "Mug"}


def test_late_input_file_syncs_only_affected_keys(spark, land, store):
    def run_sync(day_no, *rows):
        data_dir = land(*rows, table="products")
        settings = day(day_no, **PRODUCTS_ONLY)
        sync.sync_all_entities(spark, data_dir, settings, store.root, confirm_all)

    run_sync(1, make_product("A", extract_id=5), make_product("C", extract_id=6))
    run_sync(
        2, make_product("A", product_name="Old"), make_product("B", product_name="Late")
    )
    assert read_product_names(store) == {"A": "Mug", "B": "Late", "C": "Mug"}
    unsynced_df = spark.read.parquet(
        f"{store.root}/runs/{day(2).run_id}/sync/unsynced/products"
    )
    assert collect_sorted_values(unsynced_df, "product_number", "extract_id") == [
        ("A", 5),
        ("B", 1),
    ]


def test_late_detail_backfills_order_older_than_bookmark(spark, land, store):
    bookmark = {
        "stream_name": "customer_orders",
        "replication_key_value": "2025-06-01T00:00:00Z",
    }
    land(bookmark, table="stream_bookmarks")
    land(make_order_page("skipped", changed="2025-05-01T00:00:00Z", page_no=1))
    land(make_order_page("newest", changed="2025-07-01T00:00:00Z", page_no=2))
    data_dir = land(
        make_order_page("O", "other", page_no=3),
        make_order_detail("O", http_status=500),
    )
    commerce.extract_next_run(spark, data_dir, day(1), store.root)
    rows_before = rows_of(StagedTables(store, data_dir).read(CUSTOMER_ORDERS))

    land(make_order_detail("O"), make_order_detail("skipped"))
    report_df = commerce.extract_next_run(spark, data_dir, day(2), store.root).filter(
        "records > 0"
    )
    assert collect_sorted_values(report_df, "appended", "replaced_keys", "records") == [
        (1, 1, 3)
    ]
    rows_after = rows_of(StagedTables(store, data_dir).read(CUSTOMER_ORDERS))
    (corrected_row,) = (row for row in rows_after if row not in rows_before)
    assert (
        corrected_row["order_number"],
        len(json.loads(corrected_row["order_rows"])),
    ) == ("O", 1)


def test_order_with_late_lines_is_resent_until_confirmed(spark, land, store_dir):
    def run_sync(day_no, target, *responses):
        settings = day(
            day_no,
            resend_late_lines=True,
            **settings_for_entities("products", "sell_orders"),
        )
        sync.run_scheduled_sync(spark, land(*responses), settings, store_dir, target)
        outbox_path = (
            f"{store_dir}/runs/{settings.run_id}/scheduled_sync/outbox/sellOrders"
        )
        return collect_sorted_values(
            spark.read.parquet(outbox_path), "http_method", "payload LIKE '%productId%'"
        )

    assert run_sync(
        1, confirm_all, make_product_page(1, 1, P="Mug"), make_order_page("O")
    ) == [("POST", False)]
    assert (
        run_sync(2, refuse_all, make_order_detail("O"))
        == run_sync(3, confirm_all)
        == [("PATCH", True)]
    )


def test_out_of_order_batches_stage_same_rows_as_single_run(
    spark, hostile_dir, land, tmp_path
):
    responses = load_tables(hostile_dir)["commerce_responses"]
    for day_no, batch in enumerate(
        [responses[0::3], responses[1::3] + responses[:50], responses[2::3]]
    ):
        data_dir = land(*batch)
        incremental_report_df = commerce.extract_commerce_run(
            spark, data_dir, day(day_no), f"{tmp_path}/in parts"
        )
    full_report_df = commerce.extract_commerce_run(
        spark, data_dir, day(0), f"{tmp_path}/at once"
    )
    assert_same_rows(
        *(
            rows_of(df.select("stream_name", "bookmark"))
            for df in (incremental_report_df, full_report_df)
        )
    )

    def assert_staged_rows_match(stream):
        stores = (
            Store(spark, f"{tmp_path}/{name}") for name in ("in parts", "at once")
        )
        staged_dfs = [
            StagedTables(store, data_dir).extracted(stream) for store in stores
        ]
        assert_same_rows(
            *(rows_of(df.drop("src_seq", "batch_no")) for df in staged_dfs)
        )
        per_extraction_dfs = (
            rows_per_extraction(stream, df).select(*ARRIVAL_COLUMNS)
            for df in staged_dfs
        )
        assert_same_rows(*map(rows_of, per_extraction_dfs))
        assert collect_sorted_values(
            staged_dfs[0], "count(DISTINCT src_seq) = count(*)"
        ) == [True]

    for_each(spark, STREAMS, assert_staged_rows_match)


def test_late_response_sync_matches_full_sync_and_is_idempotent(
    spark, hostile_dir, tmp_path, store
):
    tables = load_tables(hostile_dir)
    early_responses = Random(2).sample(
        tables["commerce_responses"], len(tables["commerce_responses"]) // 2
    )

    def run_sync(day_no, responses):
        input_tables = {
            "commerce_responses": responses,
            "entity_snapshots": tables["entity_snapshots"],
        }
        data_dir = write_tables(tmp_path, **input_tables)
        return rows_of(
            sync.sync_late_replies(
                spark, data_dir, day(day_no), store.root, confirm_all
            )
        )

    run_sync(1, early_responses)
    expected = sync_model.late_reply_effects(
        tables, early_responses, sync_model.make_success_responder()
    )
    assert_same_rows(run_sync(2, tables["commerce_responses"]), expected)
    mtimes_before = get_file_mtimes(f"{store.root}/tables/staged")
    rerun_report = run_sync(3, tables["commerce_responses"])
    assert get_file_mtimes(f"{store.root}/tables/staged") == mtimes_before
    assert not any(
        row["deletes"] + row["creates"] + row["updates"] for row in rerun_report
    )


def test_list_page_scan_prunes_detail_responses(spark, land, store, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.files.openCostInBytes": "1"}
    )
    responses = [
        make_order_detail(str(i)) if i % 100 else make_order_page(str(i), page_no=i)
        for i in range(10_000)
    ]
    edge_cases = [
        make_order_detail(None),
        make_order_page("odd", call_kind=""),
        responses[0],
    ]
    ResponseStager(
        StagedTables(store, land(*responses, *edge_cases)), [CUSTOMER_ORDERS], day(1)
    )
    stored_df = spark.read.parquet(f"{store.root}/tables/commerce_replies")
    counts_by_kind = collect_sorted_values(stored_df.groupBy("call_kind").count(), "*")
    assert counts_by_kind == [("", 1), ("detail", 9_901), ("list", 100)]
    pages_df = stored_df.filter("call_kind = 'list'").select("page_no")
    assert len(pages_df.collect()) == 100
    scan = pages_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < len(responses) / 4


def test_compute_revisions_handles_null_and_duplicate_keys(spark, store, capsys):
    columns = ["src_seq", "response_seq", "item_no", "extract_id", *LINKS.key]

    def make_links_df(*rows):
        empty_df = empty_frame(spark, LINKS.staged_columns | ARRIVAL_COLUMNS)
        return union_all([empty_df, literal_frame(spark, columns, rows)])

    stored_df = make_links_df(
        (1, 1, 0, 1, "A", 7), (2, 1, 1, 1, None, 7), (3, 2, 0, 1, "B", 7)
    )
    rebuilt_df = make_links_df(
        (0, 1, 0, 1, "B", 7), (0, 1, 1, 1, None, 7), (0, 1, 2, 1, None, 7)
    )
    rebuild_keys_df = literal_frame(
        spark, ["extract_id", "response_seq"], [(1, 1)]
    ).selectExpr(
        "bigint(extract_id) AS extract_id", "bigint(response_seq) AS response_seq"
    )
    revisions_df = upkeep.compute_revisions(
        LINKS,
        stored_df,
        rebuild_keys_df,
        rebuilt_df,
        partial(store.publish, "differing"),
    )
    revisions_df.explain()
    assert "FullOuter" not in capsys.readouterr().out
    assert collect_sorted_values(
        revisions_df, *ARRIVAL_COLUMNS, "product_number", "retracted"
    ) == [
        (1, 0, "A", True),
        (1, 0, "B", False),
        (1, 2, None, False),
        (2, 0, "B", False),
        (2, 0, "B", True),
    ]
    empty_args = (
        rebuild_keys_df.limit(0),
        rebuilt_df.limit(0),
        partial(store.publish, "nothing"),
    )
    assert upkeep.compute_revisions(LINKS, stored_df, *empty_args).isEmpty()


def test_bookmark_aggregation_skips_scan_for_stream_without_bookmark(store, land):
    links_df = StagedTables(store, land(make_link("A", 1), table=LINKS.name)).read(
        LINKS
    )
    bookmark_df = bookmarks.aggregate_staged_bookmark(LINKS, links_df)
    assert collect_sorted_values(bookmark_df, "*") == [(LINKS.name, None, None)]
    assert not bookmark_df.inputFiles()


def test_resuming_interrupted_run_does_not_overwrite_later_run(spark, land, store):
    def make_stager(name):
        return ResponseStager(
            StagedTables(Store(spark, store.root, name), data_dir), [PRODUCTS], day(1)
        )

    data_dir = land(make_product_page(1, 1, A="Old"), make_product_page(1, 2, B="Mug"))
    make_stager("stopped").extract(PRODUCTS)
    land(make_product_page(1, 1, A="New"))
    for name in ("later", "stopped"):
        make_stager(name).stage(PRODUCTS)
        make_stager(name).finish()
    products_df = StagedTables(store, data_dir).read(PRODUCTS)
    assert collect_sorted_values(products_df, "product_number", "product_name") == [
        ("A", "New"),
        ("B", "Mug"),
    ]


def test_waiting_rows_are_reprocessed_only_when_their_parent_arrives(
    spark, land, store
):
    catalog_flags = settings_for_entities("products", "suppliers", "supplier_products")
    land(make_agreement(1), table="supplier_agreements")
    links = [
        make_link("A", 1),
        make_link("B", 1),
        make_link("B", 2),
        make_link("never", 1),
    ]
    land(*links, table="product_supplier_agreements")

    def run_sync(day_no, product_number, entity_flags=catalog_flags):
        data_dir = land(make_product(product_number), table="products")
        settings = day(day_no, **entity_flags)
        sync.sync_all_entities(spark, data_dir, settings, store.root, confirm_all)

    def read_plan_and_written_count(day_no):
        run_store = Store(spark, store.root, "sync", day(day_no).run_id)
        (version_dir,) = Path(store.root).glob(
            f"tables/waiting/product_*/*{run_store.run_label}"
        )
        plan_df = run_store.publish("plans/supplierProducts", pytest.fail)
        return (
            collect_sorted_values(plan_df, "remote_id", "kind"),
            spark.read.parquet(str(version_dir)).count(),
        )

    run_sync(1, "other")
    run_sync(2, "another")
    assert read_plan_and_written_count(2) == ([], 0)
    run_sync(3, "A", PRODUCTS_ONLY)
    run_sync(4, "B")
    expected_plan = [("A_1", "changes"), ("B_1", "changes"), ("B_2", "unresolved")]
    assert read_plan_and_written_count(4)[0] == expected_plan
    data_dir = land(make_agreement(2), table="supplier_agreements")
    backlog_df = sync.sync_backlog(
        spark, data_dir, day(5, **catalog_flags), store.root, confirm_all
    )
    assert read_plan_and_written_count(5)[0] == [("B_2", "changes")]
    assert collect_sorted_values(
        backlog_df, "remote_id", "is_carried", "is_waiting"
    ) == [("never_1", False, True)]


@pytest.mark.parametrize("cut_by", ["extract_id", "response_seq"])
def test_platform_run_parses_only_new_responses(
    spark, hostile_dir, land, tmp_path, store, cut_by
):
    tables = load_tables(hostile_dir)
    groups = list(group_by(tables["platform_responses"], cut_by).values())
    early_responses = sum(groups[0::2], [])
    late_responses = sum(groups[1::2], [])
    for day_no, responses in enumerate((early_responses, late_responses)):
        data_dir = land(*responses, table="platform_responses")
        report_df = platform.extract_platform_next_run(
            spark, data_dir, day(day_no), store.root
        )
    assert_same_rows(
        rows_of(report_df),
        platform_model.extract_platform_next_run(tables, early_responses),
    )
    (second_batch_dir,) = Path(store.root, "tables/platform_replies").glob(
        f"*{day(1).run_id}"
    )
    parsed_seqs = set(
        collect_sorted_values(spark.read.parquet(str(second_batch_dir)), "response_seq")
    )
    assert parsed_seqs and parsed_seqs <= {
        response["response_seq"] for response in late_responses
    }

    run_stores = (
        Store(spark, root, "job", "once") for root in (store.root, f"{tmp_path}/fresh")
    )
    incremental_tables, full_tables = (
        PlatformTableLoader(run_store, data_dir, PLATFORM_STREAMS, day(2)).merge()
        for run_store in run_stores
    )
    for_each(
        spark,
        full_tables,
        lambda s: assert_same_rows(
            rows_of(incremental_tables[s]), rows_of(full_tables[s])
        ),
    )


def test_superseded_platform_response_rewrites_only_dependent_rows(spark, land, store):
    def make_jobs_response(tenant, extract_id, **statuses):
        records = [
            {"job_id": job_id, "status": statuses[job_id]} for job_id in statuses
        ]
        return make_response(
            "jobs", records, extract_id=extract_id, tenant_id=tenant, flow_id="f"
        )

    def make_parent_responses(extract_id, *tenants):
        calls = ({"extract_id": extract_id, "tenant_id": tenant} for tenant in tenants)
        flows = [
            make_response("linked_flows", [{"id": "f"}], **call_fields)
            for call_fields in calls
        ]
        return [make_response("tenants", tenants, extract_id=extract_id), *flows]

    def merge_responses(run_id, *responses):
        data_dir = land(*responses, table="platform_responses")
        loader = PlatformTableLoader(
            Store(spark, store.root, "job", run_id), data_dir, [JOBS], day(1)
        )
        return dict(collect_sorted_values(loader.merge()[JOBS], "job_id", "status"))

    old_responses = [
        *make_parent_responses(1, "a", "b", "c"),
        make_jobs_response("a", 1, A="old", B="old"),
        make_jobs_response("c", 1, Z="old"),
    ]
    new_responses = [
        *make_parent_responses(2, "a", "b"),
        make_jobs_response("a", 2, A="new", B="new", C="new"),
        make_jobs_response("b", 2, D="new"),
    ]
    assert merge_responses("first", *old_responses, *new_responses) == dict.fromkeys(
        "ABCD", "new"
    ) | {"Z": "old"}
    # The retried responses for the second extraction omit two jobs and one tenant.
    retries = [
        make_jobs_response("a", 2, A="retried"),
        make_response("tenants", ["a"], extract_id=2),
    ]
    assert merge_responses("second", *retries) == {
        "A": "retried",
        "B": "old",
        "Z": "old",
    }
    (patch_dir,) = Path(store.root).glob("tables/platform/jobs/*-patch-job-second")
    assert set(
        collect_sorted_values(spark.read.parquet(str(patch_dir)), "job_id")
    ) == set("ABCD")


def test_platform_tables_match_full_load_after_retractions(
    spark, hostile_dir, land, store
):
    all_responses = load_tables(hostile_dir)["platform_responses"]
    rng = Random(3)
    max_extract_id, max_response_seq = (
        max(response[name] for response in all_responses)
        for name in ("extract_id", "response_seq")
    )
    retries = []
    for responses in group_by(
        [r for r in all_responses if r["http_status"] == 200], "stream_name"
    ).values():
        recent_responses = [
            response
            for response in responses
            if response["extract_id"] >= max_extract_id - 1
        ]
        for response in rng.sample(recent_responses, (len(recent_responses) + 2) // 3):
            overrides = rng.choice(
                [{"http_status": 500}, {"body": rng.choice(responses)["body"]}]
            )
            retries.append(
                response
                | overrides
                | {"response_seq": max_response_seq + len(retries) + 1}
            )

    def merge_responses(root, run_id, responses):
        data_dir = land(*responses, table="platform_responses")
        run_store = Store(spark, root, "job", run_id)
        return PlatformTableLoader(
            run_store, data_dir, PLATFORM_STREAMS, day(1)
        ).merge()

    merge_responses(store.root, "first", all_responses)
    incremental_tables = merge_responses(store.root, "second", retries)
    full_tables = merge_responses(f"{store.root}-2", "once", [])
    for_each(
        spark,
        full_tables,
        lambda s: assert_same_rows(
            rows_of(incremental_tables[s]), rows_of(full_tables[s])
        ),
    )
    assert not list(Path(store.root).glob("tables/platform/*/*-full-job-second"))
    assert not read_run_output(
        spark, store.root, "corrections/jobs/withdrawn"
    ).isEmpty()
