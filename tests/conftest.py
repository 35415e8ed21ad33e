import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest

from ambit.session import LOCAL_JVM_OPTIONS, build_session
from ambit.sources.tables import SCHEMAS
from tests.support.compare import collect_rows
from tests.support.odd_rows import write_sample_with_edge_cases
from tests.support.shapes import JtsReference
from tests.support.world import ReferenceModel


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare the jobs with brute force on this folder instead of the smallest sample",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Tests run many short queries, for which the JVM's quick compiler is the faster one.
    options = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{LOCAL_JVM_OPTIONS} -Xms2g -XX:TieredStopAtLevel=1",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # No result may depend on the session's time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session(4, options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, samples, tmp_path_factory):
    """The smallest sample with many awkward rows added."""
    if chosen := request.config.getoption("--tables"):
        return chosen
    folder = tmp_path_factory.mktemp("tables")
    write_sample_with_edge_cases(samples / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def started_jobs(request, spark, data_dir):
    """The jobs that the selected tests are marked with, running in the background, since each alone is mostly idle."""
    marks = filter(
        None, (item.get_closest_marker("job") for item in request.session.items)
    )
    session = spark.newSession()
    pool = ThreadPoolExecutor(3)

    def run(job):
        return collect_rows(job(session, data_dir))

    yield {mark.kwargs["run"]: pool.submit(run, mark.kwargs["run"]) for mark in marks}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(request, started_jobs):
    """The result of the job that the test is marked with."""
    return started_jobs[request.node.get_closest_marker("job").kwargs["run"]].result()


@pytest.fixture(scope="session")
def jts(spark):
    return JtsReference(spark)


@pytest.fixture(scope="session")
def world(data_dir, jts):
    return ReferenceModel(data_dir, jts)


@pytest.fixture(scope="session")
def stated_in_sql(data_dir):
    """The result of the DuckDB statement that lies beside a job's code."""
    connection = duckdb.connect()
    # Tables, not views: DuckDB skips filters that Parquet statistics seem to prove, and those ignore NaN.
    for name in SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )

    def run(job):
        return connection.sql(
            Path(job.__code__.co_filename).with_name(f"{job.__name__}.sql").read_text()
        ).fetchall()

    return run


@pytest.fixture
def limits(spark):
    """Lower some of the library's limits for a while, to take the paths that are meant for large data."""

    @contextmanager
    def lowered(**values):
        for name, value in values.items():
            spark.conf.set(f"spark.ambit.{name}", value)
        try:
            yield
        finally:
            for name in values:
                spark.conf.unset(f"spark.ambit.{name}")

    return lowered
