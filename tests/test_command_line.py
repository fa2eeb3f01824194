"""Tests for settings parsing and the command-line interface."""

import json
from datetime import UTC, datetime

import pytest

from shelfsync import Settings
from shelfsync.__main__ import main
from tests.examples import make_product
from tests.support import collect_sorted_values, write_tables


@pytest.mark.parametrize("given", ["A, B,", ["A", " B"]])
def test_warehouses_accepts_list_or_comma_separated_string(given):
    assert Settings(warehouses=given).warehouses == ("A", "B")


def test_run_time_is_normalized_to_utc_and_determines_run_id():
    settings = Settings.from_json('{"run_time": "2025-01-01T00:30:00+01:00"}')
    assert settings.run_time == datetime(2024, 12, 31, 23, 30, tzinfo=UTC)
    assert settings.run_id == "20241231T233000Z"


@pytest.mark.parametrize("mistake", [{"echo_marker": ""}, {"end_date": "yesterday"}])
def test_rejects_invalid_settings(mistake):
    with pytest.raises(ValueError):
        Settings(**mistake)


def test_runs_job_with_settings_file(spark, tmp_path, store_dir, monkeypatch):
    monkeypatch.setattr("shelfsync.__main__.build_session", lambda: spark)
    stock = [
        {"warehouse": code, "availableBalance": 4} for code in ("EAST", "EAST", "MAIN")
    ]
    data_dir = write_tables(
        tmp_path, products=[make_product("P", warehouse_stock=json.dumps(stock))]
    )
    (tmp_path / "settings.json").write_text('{"warehouses": "EAST"}')
    options = ["--settings", f"{data_dir}/settings.json", "--store", store_dir]
    main(["sync_products", data_dir, *options, "--output", f"{data_dir}/result"])
    assert collect_sorted_values(
        spark.read.parquet(f"{data_dir}/result"), "op", "stock_level"
    ) == [("create", 8)]
