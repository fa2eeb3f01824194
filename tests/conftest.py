from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfsync.session import build_session
from shelfsync.storage.store import Store
from tests.hostile import fuzz_tables
from tests.support import load_tables, sample_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC, with DST, to expose logic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    tables = fuzz_tables(load_tables(sample_dir("sf0.01")), seed=1)
    return write_tables(tmp_path_factory.mktemp("hostile"), **tables)


@pytest.fixture(scope="module")
def run_ahead(request):
    """Run the jobs for this module's selected tests in a thread pool to reduce test time."""
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    job_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield lambda run_job: {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def store(spark, store_dir):
    return Store(spark, store_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test, then restore it."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
