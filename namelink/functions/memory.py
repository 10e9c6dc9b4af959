"""Reduce the memory footprint of Python workers between tasks."""

import contextlib
from collections.abc import Iterator

import pyarrow as pa


@contextlib.contextmanager
def returning_memory() -> Iterator[None]:
    """Use the system allocator for Arrow within the block, and release unused memory on exit.

    Spark keeps idle workers alive, and each would otherwise retain its peak memory allocation.
    Arrow's default allocator returns little memory to the OS, even on request.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        # ``release_unused`` always acts on the current default pool, regardless of which pool it is called on.
        pa.default_memory_pool().release_unused()
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
