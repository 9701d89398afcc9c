import inspect
import os

import pytest

from chartfold.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    LOW_SKEW_THRESHOLD_SETTINGS,
    settings,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "chartfold-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time to expose time-zone-dependent behavior.
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def samples():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the folder of sample tables"
    )


@pytest.fixture(scope="session")
def small_folder(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_folder(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def hot_keys(spark):
    """Lower the hot-key thresholds so that small tables exercise the skew-handling code paths."""
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        yield


@pytest.fixture
def run(spark, tmp_path, tmp_path_factory):
    """Return a function that runs a plan on tables given as rows, writing any output to ``tmp_path``."""

    def run_plan(plan, *args, **tables):
        output_kwargs = (
            {"output": str(tmp_path)}
            if "output" in inspect.signature(plan).parameters
            else {}
        )
        return plan(
            spark,
            write_tables(tmp_path_factory.mktemp("tables"), **tables),
            *args,
            **output_kwargs,
        )

    return run_plan


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that reads a table written by ``run`` as sorted tuples."""
    return lambda name: to_sorted_tuples(spark.read.parquet(str(tmp_path / name)))
