import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="session")
def table(spark):
    """Builds a small table from rows and a schema string."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
