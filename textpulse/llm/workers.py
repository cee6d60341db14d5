"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark import TaskContext

K = TypeVar("K", bound=Hashable)
T = TypeVar("T")


def of_this_stage() -> dict[str, tuple]:
    """What this worker keeps. Workers outlive stages, so what an earlier stage kept is dropped first.

    This package travels to the workers with every task, so its own globals start anew there each time.
    """
    held = sys.modules.setdefault("_kept_in_worker", types.ModuleType("_kept_in_worker")).__dict__
    task = TaskContext.get()
    stage = task.stageId() if task else None
    if "values" not in held or held["stage"] != stage:
        held["stage"], held["values"] = stage, {}
    return held["values"]


def kept_in_worker(make: Callable[[K], T], key: K) -> T:
    """``make(key)``, kept for later tasks of the stage; one object for each ``make``, that of the last key."""
    kept = of_this_stage()
    name = f"{make.__module__}.{make.__qualname__}"
    if kept.get(name, (None,))[0] != key:
        kept[name] = key, make(key)
    return kept[name][1]
