"""Run independent Spark writes concurrently from the driver.

Spark schedules jobs submitted from several driver threads side by side, so tables
that do not depend on each other (the four masters, the dimensions, the marts)
are written at once instead of one after another, keeping the cluster busy while
a small job waits on its last task.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: dict[str, Callable[[], T]], workers: int = 4) -> dict[str, T]:
    """Run callables concurrently; returns their results by name, raising the first error."""
    if len(tasks) <= 1 or workers <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
