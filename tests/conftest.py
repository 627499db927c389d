import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from shelfstats.operators.skew import SLICE_ROWS_SETTING
from shelfstats.session import build_session
from shelfstats.sources.layers import BUCKETS_SETTING
from shelfstats.sources.store import Commit, Store
from shelfstats.sources.tables import create_store
from tests.awkward import generate_edge_case_tables, write_tables

# The tests run thousands of tiny plans, for which the optimizing JIT compiler never pays off.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        # The tests write thousands of tiny files, so avoid creating a checksum file for each one.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    session = build_session("shelfstats-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sliced(spark) -> SparkSession:
    """Return a session that treats groups of more than a few rows as skewed and buckets all state."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "8")
    session.conf.set(BUCKETS_SETTING, "4")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1, n_days=45)
    )


@pytest.fixture
def output(spark, tmp_path) -> Store:
    """Return an empty store."""
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def store(spark, tmp_path, awkward_dir) -> Store:
    """Return a store initialized from the edge-case tables."""
    return create_store(spark, str(tmp_path / "store"), awkward_dir)


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, list[str]]:
    """Record the physical plan of each write to any store, keyed by table name."""
    plans = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def spy(writer, path, **kwargs):
        plans[path.split("/")[-2]].append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        return original_parquet(writer, path, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return plans


@pytest.fixture
def scans(spark, monkeypatch) -> dict[str, list[str]]:
    """Record the location of each file scan in the query plans, keyed by action type (``write`` or ``fetch``)."""
    locations = defaultdict(list)
    dataframe_cls = type(spark.range(0))

    def patch_action(
        cls: type, action: str, action_type: str, get_df=lambda df: df
    ) -> None:
        original = getattr(cls, action)

        def spy(self, *args, **kwargs):
            plan = spark._jvm.PythonSQLUtils.explainString(
                get_df(self)._jdf.queryExecution(), "formatted"
            )
            locations[action_type].extend(re.findall(r"Location: \w+ \[([^],]*)", plan))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, spy)

    patch_action(DataFrameWriter, "parquet", "write", lambda writer: writer._df)
    for action in ("collect", "count", "isEmpty"):
        patch_action(dataframe_cls, action, "fetch")
    return locations


@pytest.fixture
def opened(monkeypatch) -> dict[str, set[str]]:
    """Record the store directories passed to a reader, keyed by table name. Clear the dict to reset it."""
    paths_by_table = defaultdict(set)
    original_read_writes = Store.read_writes

    def spy(self, name, paths):
        paths_by_table[name].update(paths)
        return original_read_writes(self, name, paths)

    for cls in (Store, Commit):
        monkeypatch.setattr(cls, "read_writes", spy)
    return paths_by_table
