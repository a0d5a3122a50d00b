"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from tillstream.operators import groups
from tillstream.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared Spark session.

    The time zone has daylight saving and a half-hour offset, to catch results that depend on it.
    Shuffle partition coalescing is disabled so that even small inputs span multiple tasks.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory with one week of generated orders, used for end-to-end job tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["week", "crowded"])
def either_dir(request, data_dir, crowded):
    """Parametrize a test over the `data_dir` and `crowded` data directories."""
    return data_dir if request.param == "week" else crowded.path


@pytest.fixture
def small_groups_are_hot(monkeypatch):
    """Lower the hot-key thresholds so a few hundred rows can trigger skew handling."""
    monkeypatch.setattr(groups, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(groups, "HOT_ROWS", 8)
    monkeypatch.setattr(groups, "SAMPLED_SHARE", 1.0)
