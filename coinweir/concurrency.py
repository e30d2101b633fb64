"""Utilities for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar
from weakref import WeakValueDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_LOCKS = WeakValueDictionary()
_LOCKS_GUARD = Lock()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run ``actions`` concurrently in the caller's job group and return their results in order.

    A failed action doesn't cancel the others; its exception is raised after they have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def in_turn(resource: str) -> Iterator[None]:
    """Hold an exclusive, process-local lock on ``resource`` for the duration of the block."""
    with _LOCKS_GUARD:
        lock = _LOCKS.setdefault(resource, Lock())
    with lock:
        yield
