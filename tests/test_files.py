"""Tests for staged files, legacy snapshots and stream caches. Edge-case text and invalid files are synthetic."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest

from shelfsync.jobs.state import import_legacy_snapshots
from shelfsync.jobs.sync import sync_suppliers
from shelfsync.operators.frames import literal_frame
from shelfsync.settings import EXAMPLE_SETTINGS
from shelfsync.sources.cache import merge_into_cache
from shelfsync.sources.csv_files import read_csv, write_csv
from shelfsync.sources.legacy import read_legacy_snapshots
from shelfsync.sources.staged_files import load_staged
from shelfsync.sources.streams import AGREEMENTS, CUSTOMER_ORDERS, LINKS, PRODUCTS
from tests.support import collect_sorted_values


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    texts = [
        "a\r\nb",
        "a\r",
        "\n",
        " x ",
        '"',
        'a\\"',
        "\\",
        "#x",
        "007",
        "é🌿",
        ",",
        "null",
        None,
    ]
    df = literal_frame(spark, ["first", "last"], zip(texts, texts))
    write_csv(df, f"{tmp_path}/texts")
    assert collect_sorted_values(
        read_csv(spark, f"{tmp_path}/texts"), "*"
    ) == collect_sorted_values(df, "*")


def test_streams_resolve_by_full_name_before_alias(spark, tmp_path):
    (tmp_path / "Products.CSV").write_bytes(
        b'_name,COST,productNumber\r\nx,,"0\r\n07"\r\n'
    )
    (tmp_path / "._products.csv").write_text("junk")
    (tmp_path / f"{LINKS.aliases[0]}.csv").write_text("supplierAgreementNumber\n7\n")
    (tmp_path / f"{LINKS.name}.csv").write_text("supplierAgreementNumber\n6.0\n")
    orders_query = (
        "SELECT 'O' AS orderNumber, TIMESTAMP '2025-01-05T09:00:00Z' AS orderDate"
    )
    spark.sql(orders_query).write.parquet(f"{tmp_path}/sellOrders")
    data_dir = str(tmp_path)

    products_df = load_staged(spark, data_dir, PRODUCTS)
    assert products_df.dtypes == list(PRODUCTS.staged_columns.items())
    assert collect_sorted_values(products_df, "product_number", "cost", "enabled") == [
        ("0\r\n07", None, "true")
    ]
    orders_df = load_staged(spark, data_dir, CUSTOMER_ORDERS)
    assert collect_sorted_values(orders_df, "order_number", "order_date") == [
        ("O", "2025-01-05T09:00:00.000000Z")
    ]
    assert collect_sorted_values(
        load_staged(spark, data_dir, LINKS), "supplier_agreement_number"
    ) == [6]
    assert load_staged(spark, data_dir, AGREEMENTS).isEmpty()


@pytest.mark.parametrize("only_spark_can_open", [False, True])
def test_parquet_files_with_different_schemas_preserve_all_values(
    spark, tmp_path, only_spark_can_open
):
    data_dir = f"{tmp_path}/an export"
    if only_spark_can_open:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.far.link./in", tmp_path.as_uri()
        )
        data_dir = "viewfs://far/in/export"
    wide_columns = "'Q' AS product_number, 'Mug' AS product_name, false AS enabled"
    for columns in ("1 AS productNumber", wide_columns):
        spark.sql(f"SELECT {columns}").write.mode("append").parquet(
            f"{data_dir}/products"
        )
    products_df = load_staged(spark, data_dir, PRODUCTS)
    values = collect_sorted_values(
        products_df, "product_number", "product_name", "enabled"
    )
    assert values == [("1", None, "true"), ("Q", "Mug", "false")]


def test_legacy_snapshots_support_custom_columns(spark, tmp_path):
    (tmp_path / "products.snapshot.csv").write_text(
        "remoteId,planner_id,stockLevel,unlimitedStock,updated_at,signature\n"
        "007,5.0,12.0,False,2025-01-05T10:00:00+01:00,x\n"
        "nan,6,2.5,maybe,NoneZ,x\n"
    )
    (tmp_path / "suppliers.snapshot.csv").touch()
    snapshots_df = read_legacy_snapshots(
        spark, str(tmp_path), {"planner_id": "target_id"}
    )
    columns = ("remote_id", "target_id", "stock_level", "unlimited_stock", "updated_at")
    assert collect_sorted_values(snapshots_df, *columns) == [
        ("007", 5, 12, False, datetime(2025, 1, 5, 9, tzinfo=UTC)),
        ("nan", 6, None, None, None),
    ]
    assert read_legacy_snapshots(spark, f"{tmp_path}/missing").isEmpty()


def test_sync_resumes_from_legacy_snapshots_and_external_files(
    spark, tmp_path, store_dir
):
    (tmp_path / "suppliers.snapshot.csv").write_text(
        "remoteId,old_id,name\n1,5,Same\n2,6,Old\n"
    )
    staged_csv = "supplierAgreementNumber,name\n1,Same\n2,New\n2,New\n"
    (tmp_path / "SupplierAgreements.csv").write_text(staged_csv)
    with pytest.raises(Exception, match="No target id"):
        import_legacy_snapshots(spark, str(tmp_path), EXAMPLE_SETTINGS, store_dir)
    settings = replace(EXAMPLE_SETTINGS, foreign_files=True, legacy_id_column="old_id")
    import_legacy_snapshots(spark, str(tmp_path), settings, store_dir)
    changes_df = sync_suppliers(spark, str(tmp_path), settings, store_dir)
    assert collect_sorted_values(changes_df, "op", "target_id") == [("update", 6)]


def test_missing_data_dir_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        sync_suppliers(spark, f"{tmp_path}/nowhere")


def test_cache_upserts_full_rows_with_schema_evolution(spark, store):
    first_df = literal_frame(
        spark, ["product_number", "src_seq", "old"], [("A", 1, "a"), ("B", 2, "b")]
    )
    updates = [("B", 3, "early"), ("B", 4, "last"), ("nan", 5, "keyless")]
    second_df = literal_frame(spark, ["product_number", "src_seq", "new"], updates)
    for label, batch_df in (
        ("first", first_df),
        ("second", second_df),
        ("again", second_df),
    ):
        cache_df = merge_into_cache(store, PRODUCTS, batch_df, label)
    assert collect_sorted_values(cache_df, "*") == [
        ("A", 1, "a", None),
        ("B", 4, None, "last"),
    ]
