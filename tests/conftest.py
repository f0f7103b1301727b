import os
import tempfile

import pytest

from herald.session import local_session

TABLE_NAMES = [
    "customers", "campaigns", "outbound_messages", "send_jobs", "queue_payloads", "delivery_attempts",
    "status_updates", "send_requests", "preview_requests", "customer_patches", "intake_records",
]


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
