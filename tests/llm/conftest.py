"""Fixtures that exercise large-table code paths with small inputs."""

import pytest

from platewear.llm.tables import BROADCAST_BYTES_SETTING
from platewear.session import session_settings


@pytest.fixture
def as_if_large(spark, many_slices):
    """Disable lookup broadcasts and partition coalescing, and lower the hot-key threshold."""
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "-1"}):
        yield
