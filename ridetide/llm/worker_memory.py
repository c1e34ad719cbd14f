"""Reduce the memory footprint of idle Python workers."""

import ctypes
import weakref
from contextlib import suppress

import pyarrow as pa
from pyspark import TaskContext

_registered_tasks: weakref.WeakSet[TaskContext] = weakref.WeakSet()


def release_memory_after_task() -> None:
    """Register a finalizer that releases unused memory to the OS when the current task ends.

    Spark reuses Python workers, and their allocators retain hundreds of megabytes that would
    otherwise be unavailable to the executor in later stages.
    """
    task = TaskContext.get()
    if task not in _registered_tasks:
        _registered_tasks.add(task)
        weakref.finalize(task, _release_memory)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError):
        ctypes.CDLL(None).malloc_trim(0)
