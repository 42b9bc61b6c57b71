"""What a Python worker keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_held: dict[tuple, object] = {}


def held(make: Callable[..., T], *settings: Hashable) -> T:
    """``make(*settings)``, kept for later tasks of this worker until another is asked
    for: stages that follow each other never hold their caches at the same time."""
    key = (make.__module__, make.__qualname__, settings)
    if key not in _held:
        _held.clear()
        _held[key] = make(*settings)
    return _held[key]
