"""What a Python worker keeps from one task to the next.

A worker serves many operators in turn.  Each keeps at most one object, and a task of
another operator lets it go first, so that their memories never add up.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa

_KEPT: dict[tuple, Any] = {}


def kept(make: Callable[[str], Any], name: str) -> Any:
    """``make(name)``, kept until a task asks for something else."""
    if (make, name) not in _KEPT:
        let_go()
        _KEPT[make, name] = make(name)
    return _KEPT[make, name]


def let_go() -> None:
    """Forget what an earlier task kept, and give unused Arrow buffers back."""
    _KEPT.clear()
    pa.default_memory_pool().release_unused()
