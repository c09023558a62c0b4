"""Release memory freed by finished tasks to the operating system.

Spark reuses Python workers across tasks, and their allocators retain freed memory. In a multi-stage
job, each idle worker would otherwise stay at its peak memory usage for the lifetime of the executor.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

Batches = Iterable[pa.RecordBatch]


def release_unused() -> None:
    """Release free pages from Arrow's memory pool and, if ``malloc_trim`` is available, from the C heap."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(
    func: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a ``mapInArrow`` function to release unused memory before and after it runs."""

    def wrapper(batches: Batches) -> Iterator[pa.RecordBatch]:
        release_unused()
        yield from func(batches)
        release_unused()

    return wrapper
