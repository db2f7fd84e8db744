import pytest

from ledgerflow.session import get_session, work_root


@pytest.fixture(scope="session")
def spark():
    session = get_session(app="ledgerflow-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    work_root(session)
    yield session
    session.stop()
