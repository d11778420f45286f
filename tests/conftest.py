import os
from functools import partial
from pathlib import Path

import pytest

from tests.helpers import local_session, write_source
from tests.hostile import generate_adversarial_tables


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["hostile tables", "large tables"])
def any_source(request, data_dir, tmp_path_factory) -> str:
    """Provide either small tables of edge cases or tables large enough to expose approximation error."""
    if request.param == "large tables":
        return str(data_dir / "sf0.1")
    return write_source(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=2)
    )


@pytest.fixture
def make_source(tmp_path):
    """Return a function that writes or overwrites the test's source tables from lists of rows."""
    return partial(write_source, tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
