import pytest
from pyspark.sql import functions as F

from larder.operators import joins


@pytest.fixture(params=[False, True], ids=["small", "as if huge"])
def is_huge(request, monkeypatch):
    """Run a test twice, the second time with every join key treated as skewed and salted."""
    if request.param:
        monkeypatch.setattr(joins, "salt_counts", lambda *_: F.lit(3))
    return request.param
