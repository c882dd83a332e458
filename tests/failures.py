"""Fault injection for failing a job at a specific commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from paysieve.sources.files import Location


@contextmanager
def stopping_at(version: str, after_publishing: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before or after publishing a table version, such as 'payments/v00000002'."""
    original_create = Location.create

    def create_or_fail(location: Location, text: str = "") -> None:
        is_target = location.path.endswith(f"{version}/_PUBLISHED")
        if after_publishing or not is_target:
            original_create(location, text)
        if is_target:
            raise RuntimeError("stopped on purpose")

    with patch.object(Location, "create", create_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
