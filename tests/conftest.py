import os
import tempfile

import pytest

from medalstar.session import local_session


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="medalstar-tests-")
    session = local_session(
        app_name="medalstar-tests",
        shuffle_partitions=8,
        warehouse_dir=os.path.join(scratch, "warehouse"),
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
