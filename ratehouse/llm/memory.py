"""Release unused memory from long-lived Python processes between steps."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release freed memory to the operating system on exit.

    Spark reuses Python workers and allocators retain freed memory, so later stages would otherwise inherit the peak
    memory usage of earlier ones. Inside the context, Arrow shares NumPy's system allocator, which can be trimmed.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        pa.system_memory_pool().release_unused()


def with_memory_release(
    func: Callable[..., Batches], *args
) -> Callable[[Batches], Batches]:
    """Return a `mapInArrow` function that calls `func(*args, batches)` and releases unused memory afterwards."""

    def wrapper(batches: Batches) -> Batches:
        with returning_memory():
            yield from func(*args, batches)

    return wrapper
