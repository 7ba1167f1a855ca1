import pytest


@pytest.fixture(scope="session")
def small_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_folder(data_root):
    return str(data_root / "sf0.1")
