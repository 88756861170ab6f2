"""What a Python worker keeps between tasks.

Spark reuses workers for later stages and later operators. A worker therefore
keeps the tools of one operator only, such as a loaded vocabulary and its cache.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_kept: dict[Hashable, object] = {}


def kept(key: Hashable, build: Callable[[], T]) -> T:
    """The object built for ``key``; it takes the place of any other."""
    if key not in _kept:
        clear()
        _kept[key] = build()
    return _kept[key]


def clear() -> None:
    """Drop what an earlier operator left, for one that needs the memory and keeps nothing itself."""
    _kept.clear()
