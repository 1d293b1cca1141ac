"""Concurrent submission of independent Spark jobs, with optional failure isolation."""

import logging
import time
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

PARALLEL_STEPS_SETTING = "spark.tabassay.parallelSteps"
DEFAULT_PARALLEL_STEPS = 12


@dataclass(frozen=True)
class StepResult:
    """A step's return value and duration, or its error message if it failed."""

    value: Any = None
    seconds: float | None = None
    error_text: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.error_text is None


def attempt(name: Hashable, step: Callable[[], Any]) -> StepResult:
    """Run a step. Exceptions are logged and reported in the result instead of being raised."""
    start_time = time.perf_counter()
    try:
        result = StepResult(step(), time.perf_counter() - start_time)
    except Exception as error:
        error_text = f"{type(error).__name__}: {error}"
        log.warning(
            "%s failed: %s", name, error_text, exc_info=log.isEnabledFor(logging.DEBUG)
        )
        return StepResult(error_text=error_text)
    log.info("%s took %.1f s", name, result.seconds)
    return result


def run_concurrently(
    spark: SparkSession, steps: Mapping[Hashable, Callable[[], Any]]
) -> dict:
    """Run steps in a thread pool, so that one step's short jobs use the idle time between another's."""
    max_workers = int(
        spark.conf.get(PARALLEL_STEPS_SETTING, str(DEFAULT_PARALLEL_STEPS))
    )
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}


def try_run_concurrently(
    spark: SparkSession, steps: Mapping[Hashable, Callable[[], Any]]
) -> dict[Any, StepResult]:
    """Like `run_concurrently`, but isolate failures so that a failing step does not affect the others."""
    return run_concurrently(
        spark, {name: partial(attempt, name, step) for name, step in steps.items()}
    )


def get_successful_results(results: Mapping[Hashable, StepResult]) -> dict:
    """Return the values of the successful steps, keyed by step name."""
    return {name: result.value for name, result in results.items() if result.succeeded}


def get_error_messages(results: Mapping[Hashable, StepResult]) -> dict:
    """Return the error messages of the failed steps, keyed by step name."""
    return {
        name: result.error_text
        for name, result in results.items()
        if not result.succeeded
    }
