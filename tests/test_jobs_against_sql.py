"""Compare jobs that have a reference SQL statement against DuckDB on the sample tables."""

import duckdb
import pyarrow as pa
import pytest

from shelfsync.__main__ import JOBS
from shelfsync.jobs.sql import list_sql_jobs, read_statement
from tests.support import TABLES, arrow_to_rows, assert_same_rows, sample_dir


@pytest.fixture(scope="module")
def database():
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(
                f"{sample_dir('sf0.01')}/{table}.parquet"
            ).create_view(table)
        yield connection


@pytest.fixture(scope="module")
def results(spark, run_ahead):
    return run_ahead(lambda name: JOBS[name](spark, sample_dir("sf0.01")).toArrow())


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_sql(results, database, name):
    expected = database.sql(read_statement(name)).to_arrow_table()
    utc_schema = pa.schema(
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in expected.schema
    )
    actual = results[name].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(arrow_to_rows(actual), arrow_to_rows(expected.cast(utc_schema)))
