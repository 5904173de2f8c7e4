"""Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import (
    FIRST_COMPLETED,
    Future,
    ThreadPoolExecutor,
    as_completed,
    wait,
)
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]], at_once: int = 8
) -> list[Result]:
    """Run the actions in threads that inherit the caller's job group, and return their results in order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(at_once) as pool:
        futures = [_submit(spark, pool, action) for action in actions]
        return [future.result() for future in futures]


def run_as_completed(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 8
) -> Iterator[Result]:
    """Like :func:`run_concurrently`, but accept an unbounded iterable and yield results in completion order.

    The next action starts when any running action finishes, so a slow action doesn't block the others.
    """
    with ThreadPoolExecutor(at_once) as pool:
        running: set[Future[Result]] = set()
        for action in actions:
            running.add(_submit(spark, pool, action))
            if len(running) == at_once:
                finished, running = wait(running, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in finished)
        yield from (future.result() for future in as_completed(running))


def _submit(
    spark: SparkSession, pool: ThreadPoolExecutor, action: Callable[[], Result]
) -> Future[Result]:
    def run_in_session() -> Result:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(run_in_session)
    )
