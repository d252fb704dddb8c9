"""Submitting independent Spark jobs side by side, so that small ones do not idle the cluster."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from graphlib import TopologicalSorter
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    items: Iterable[Item],
    work: Callable[[Item], Result],
    after: Mapping[Item, Iterable[Item]] | None = None,
) -> dict[Item, Result]:
    """Run ``work`` on every item, as soon as the items that it comes ``after`` are done.

    A failure is raised once all running work has ended. The jobs inherit the caller's job group
    and scheduler pool, so they are cancelled along with it.
    """
    waits_for = {item: list((after or {}).get(item, ())) for item in items}
    running: dict[Item, Future] = {}

    def run(item: Item) -> Result:
        for earlier in waits_for[item]:
            running[earlier].result()
        return work(item)

    with ThreadPoolExecutor(len(waits_for) or 1) as pool:
        for item in TopologicalSorter(waits_for).static_order():
            target = inheritable_thread_target(spark)(run)
            running[item] = pool.submit(copy_context().run, target, item)
    return {item: running[item].result() for item in waits_for}


def computed_once(method: Callable[..., Result]) -> property:
    """A cached property that threads wait for instead of each computing it."""

    @wraps(method)
    def get(self) -> Result:
        with vars(self).setdefault(f"_{method.__name__}_lock", Lock()):
            if method.__name__ not in vars(self):
                vars(self)[method.__name__] = method(self)
            return vars(self)[method.__name__]

    return property(get)
