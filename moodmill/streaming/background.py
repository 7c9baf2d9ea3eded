"""Run writes on a background thread so they overlap with subsequent work."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield ``submit(action, *args)``, which runs the action on a background thread.

    Actions run sequentially. Both calling ``submit`` and exiting the context wait for the previous
    action and re-raise its exception, if any.
    """
    pending: list[Future] = []

    def wait() -> None:
        if pending:
            pending.pop().result()

    def submit(action: Callable[..., None], *args: object) -> None:
        wait()
        pending.append(pool.submit(inheritable_thread_target(spark)(action), *args))

    with ThreadPoolExecutor(max_workers=1) as pool:
        yield submit
        wait()
