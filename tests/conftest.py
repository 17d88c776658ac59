"""Shared fixtures, including the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from tallymark.plans.joins import BROADCAST_BYTES, ROWS_PER_SHARD
from tallymark.session import session_builder
from tallymark.sources.filesystem import Location
from tests.awkward_tables import make_edge_case_tables, write_data_dir
from tests.helpers import executed_plan, settings, shuffle_row_counts


@pytest.fixture(scope="session")
def spark():
    """Create a session in a DST time zone to expose results that wrongly depend on the zone."""
    session = (
        session_builder("tallymark tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("data") / "odd 100%", make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def nothing_fits(spark):
    """Force large-table code paths by disabling broadcasts and lowering the hot-key threshold."""
    limits = {
        BROADCAST_BYTES: 0,
        ROWS_PER_SHARD: 10,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        yield


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the executed plan of every subsequent Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield plans


@pytest.fixture
def written_shuffles(monkeypatch):
    """Capture the row count of each shuffle in every subsequent Parquet write."""
    counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        counts.extend(shuffle_row_counts(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return counts


@pytest.fixture
def crash_at_commit(monkeypatch):
    """Return a function that injects a crash just before or after the nth subsequent commit."""
    original_create_json = Location.create_json

    def inject_crash(n, after=False):
        remaining = iter(range(n - 1, -1, -1))

        def create_json_or_crash(location, content):
            should_crash = next(remaining, None) == 0
            if after or not should_crash:
                original_create_json(location, content)
            if should_crash:
                raise ConnectionError("simulated crash")

        monkeypatch.setattr(Location, "create_json", create_json_or_crash)

    return inject_crash
