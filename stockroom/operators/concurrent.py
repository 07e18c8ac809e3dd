"""Running independent Spark jobs side by side.

Small jobs leave most executor cores idle; submitting independent jobs from
several driver threads lets the scheduler interleave their tasks. Results
come back in the order of the inputs, and the first failure is raised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# At most this many jobs are submitted at once.
MAX_PARALLEL_JOBS = 8


def run_all(tasks: Iterable[Callable[[], T]], workers: int = MAX_PARALLEL_JOBS) -> list[T]:
    """Run the callables concurrently and return their results in order."""
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
