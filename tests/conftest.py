import os
import sys

import pytest

sys.path[:0] = [os.path.dirname(os.path.abspath(__file__)), os.path.dirname(os.path.dirname(os.path.abspath(__file__)))]

from table_checks import data_dir


@pytest.fixture(scope="session")
def spark():
    from sectorpulse.session import local_session

    session = local_session(8, app="sectorpulse-tests")
    yield session


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return data_dir("odd")
