import pytest

from ledgersieve.sizing import BROADCAST_ROWS_SETTING, SLICE_ROWS_SETTING


@pytest.fixture(scope="session")
def tight(spark):
    """Return a session with low size thresholds, so even small inputs are tiled and shuffled."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "400")
    session.conf.set(BROADCAST_ROWS_SETTING, "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(params=["spark", "tight"])
def either_session(request):
    return request.getfixturevalue(request.param)
