"""Tests for running actions concurrently."""

import threading
from functools import partial
from itertools import count, islice

import pytest

from tallygrove.concurrency import run_as_completed


def test_slow_action_does_not_block_fast_actions(spark):
    release_event = threading.Event()
    results = run_as_completed(
        spark,
        [partial(release_event.wait, 60), *(partial(str, n) for n in range(9))],
        at_once=2,
    )
    assert list(islice(results, 9)) == list("012345678")
    release_event.set()
    assert list(results) == [True]


def test_actions_are_consumed_lazily_as_threads_become_available(spark):
    counter = count()
    next(run_as_completed(spark, (partial(str, n) for n in counter), at_once=3))
    assert next(counter) == 3


def test_action_exception_propagates(spark):
    with pytest.raises(ValueError):
        list(run_as_completed(spark, [partial(int, "1"), partial(int, "one")]))
