import os

import pytest


@pytest.fixture(scope="session")
def large_sample_feed(sample_feed):
    """Return the path to the 10x sample tables, for metrics that need a large sample."""
    return os.path.join(os.path.dirname(sample_feed), "sf0.1")
