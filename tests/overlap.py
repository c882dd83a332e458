"""Test helper for verifying that steps run concurrently."""

from __future__ import annotations

from collections.abc import Callable
from threading import Barrier


def wrap_with_barrier(barrier: Barrier, step: Callable) -> Callable:
    """Wrap `step` to wait at `barrier` before running, so that it fails if the steps run sequentially."""

    def wrapper(*args):
        barrier.wait()
        return step(*args)

    return wrapper
