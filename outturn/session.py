"""Spark session setup and session-level utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import outturn

T = TypeVar("T")

# Performance tuning for large and skewed inputs. None of these settings affect results.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions, Spark would otherwise average shuffle block sizes and miss skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketches per country and month far exceed the default sort-based fallback threshold of 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Ledgers compress to about ten bytes per row, so even a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Jobs share cleaning steps and therefore generated code, so cache it and load it directly.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with `settings`, using the library defaults for any unset options.

    Omit `master` under spark-submit, whose options take precedence over the defaults.
    """
    user_conf = SparkConf().setAll(list((settings or {}).items()))
    if master is not None:
        user_conf.setMaster(master)
    # Settings from spark-submit and spark-defaults.conf are only visible once the JVM has started.
    SparkContext._ensure_initialized(conf=user_conf)
    conf = SparkConf().setAll(user_conf.getAll())
    for name, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).appName("outturn").getOrCreate()


def register_pickle_by_value() -> None:
    """Serialize the library's executor-side functions by value so they ship with each task.

    This avoids having to install the package on executors.
    """
    cloudpickle.register_pickle_by_value(outturn)


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings within a `with` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(thread_name_prefix="outturn") as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
    return [future.result() for future in futures]
