"""SparkSession configuration and a helper for running independent jobs concurrently."""

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streaming queries never drop late data, so their state must be able to exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A load or a set of streaming queries overflows the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode: use a throughput-oriented GC and list directories without launching a Spark job.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 8

_defaults_ref_counts = Counter()
_defaults_lock = Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Create a SparkSession with the recommended settings, which do not affect results."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("kerbstone").config(map=settings).getOrCreate()


def local_session(
    cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with ``build_session``, using all cores by default."""
    cores = cores or os.cpu_count()
    cpu_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_SETTINGS, **cpu_settings, **(overrides or {})})


@contextmanager
def default_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config value unless the user has set it. Contexts may overlap."""
    with _defaults_lock:
        if (
            applied := bool(_defaults_ref_counts[spark, key])
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, str(value))
            _defaults_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        if applied:
            with _defaults_lock:
                _defaults_ref_counts[spark, key] -= 1
                if not _defaults_ref_counts[spark, key]:
                    del _defaults_ref_counts[spark, key]
                    spark.conf.unset(key)


def bulk_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Make readers created in this context list files with one task per core, not one per path."""
    cores = spark.sparkContext.defaultParallelism
    return default_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle.

    Results are returned in input order. A failure is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
