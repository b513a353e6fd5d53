import os
from pathlib import Path

import pytest

from punctual.session import create_session
from tests.samples import awkward, corner_line
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone no table uses, to expose reliance on that setting."""
    return create_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def corner_folder(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("corner")
    return write_tables(
        folder, **corner_line.SCHEDULE, vehicle_positions=corner_line.PINGS
    )
