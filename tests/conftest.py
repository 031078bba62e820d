from __future__ import annotations

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import data_folder, start_session, write_tables


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def sample():
    """Data directory with a few thousand realistic rows."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Data directory of small tables with nulls, ties, duplicates and edge-case values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over all three data directories."""
    return request.getfixturevalue(request.param)
