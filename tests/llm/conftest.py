import pytest

from cardrisk.operators import joins


@pytest.fixture
def nothing_is_small(monkeypatch, settings):
    """Force small inputs onto the large-corpus code path: disable broadcast joins and salt hot keys."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("nothing_is_small")
