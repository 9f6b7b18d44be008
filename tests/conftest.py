"""Shared fixtures, including the Spark session and test data directories."""

import os
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from cartlens.session import build_session
from tests import shop_data
from tests.helpers import changed_settings, physical_plan

# Thousands of small query plans create many short-lived objects and a lot of generated code.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    """Provide a Spark session in a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return shop_data.write_tables(
        tmp_path_factory.mktemp("awkward"), **shop_data.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def partitioned_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("partitioned")
    return shop_data.write_partitioned(
        data_dir, **shop_data.generate_edge_case_tables()
    )


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return shop_data.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Override Spark session configs for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss after every checkpoint by dropping shuffle output and cached RDDs."""
    jsc = spark.sparkContext._jsc
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    checkpointed_dfs = []

    def checkpoint_with_executor_loss(df):
        checkpointed_dfs.append(original_checkpoint(df))
        jsc.sc().env().mapOutputTracker().removeOutputsOnHost(
            jsc.sc().env().blockManager().blockManagerId().host()
        )
        for cached_rdd in list(jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        return checkpointed_dfs[-1]

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_executor_loss)
    return checkpointed_dfs


@pytest.fixture
def pinned_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during a test."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_plan_and_checkpoint)
    return plans


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every table saved during a test, keyed by path."""
    original_save, plans = DataFrameWriter.save, {}

    def record_plan_and_save(writer, path, *args, **options):
        plans[path] = physical_plan(writer._df)
        original_save(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", record_plan_and_save)
    return plans
