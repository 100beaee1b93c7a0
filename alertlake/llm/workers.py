"""Memory of Python workers, which wait for more tasks after a stage has ended."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa


def tidy(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The same work on batches; afterwards Arrow returns the memory it keeps for more of them."""
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run
