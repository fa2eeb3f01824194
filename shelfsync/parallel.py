"""Submit independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENCY = 16


def run_with_dependencies(
    spark: SparkSession,
    steps: Mapping[Name, Callable[[], Result]],
    waits: Mapping[Name, Iterable[Name]],
) -> dict[Name, Result]:
    """Run each step after its dependencies in ``waits``, which must precede it in ``steps``.

    A step fails if any of its dependencies fails. All steps finish before the first failure is
    raised, so a failure never interrupts another step.
    """
    futures: dict[Name, Future[Result]] = {}

    def run_step(
        step: Callable[[], Result], dependencies: list[Future[Result]]
    ) -> Result:
        for dependency in dependencies:
            dependency.result()
        return step()

    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        for name, step in steps.items():
            dependencies = [
                futures[upstream]
                for upstream in waits.get(name, ())
                if upstream in steps
            ]
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_step), step, dependencies
            )
    return {name: future.result() for name, future in futures.items()}


def for_each(
    spark: SparkSession, items: Iterable[Item], step: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``step`` on all items concurrently and return the results keyed by item."""
    return run_with_dependencies(
        spark, {item: partial(step, item) for item in items}, waits={}
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run the steps concurrently and return their results in order."""
    return list(run_with_dependencies(spark, dict(enumerate(steps)), waits={}).values())
