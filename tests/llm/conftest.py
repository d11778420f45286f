import random

import pytest


@pytest.fixture
def draw() -> random.Random:
    return random.Random(5)


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the directory containing 1,000 sample documents and their related tables."""
    return str(data_dir / "sf0.01")
