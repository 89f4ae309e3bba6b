import pytest
from pyspark.sql import functions as F

from tests.helpers import settings


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so a small shuffle keeps many partitions, as a large one would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def broadcasts(monkeypatch):
    """Return a list that records every DataFrame passed to ``F.broadcast``."""
    broadcast_dfs = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    return broadcast_dfs
