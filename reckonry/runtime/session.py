"""SparkSession creation, configuration and concurrency helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join instead of a sort-merge join when partitions are within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Parquet decompresses to several times its file size, which matters when Spark decides what to broadcast.
    "spark.sql.sources.fileCompressionFactor": "3",
    # Every delivery and micro-batch repeats the same plans, whose generated code exceeds the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than running most small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Approximate row count at which a key or group is treated as hot (skewed) and split across several tasks.
HOT_KEY_SETTING = "spark.reckonry.hotKeyRows"
_DEFAULT_HOT_KEY_THRESHOLD = 20_000

_config_lock = RLock()


def build_session(
    app_name: str = "reckonry", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's recommended settings. Results do not depend on them."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    if is_local(spark) and not spark.sparkContext.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_THRESHOLD)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is based on file sizes for file-backed DataFrames."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block. Holds a lock so each thread restores the original values."""
    with _config_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def in_background[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> Iterator[list[Future[R]]]:
    """Submit one Spark action per item, in order, and yield the futures. Each is awaited or cancelled on exit."""
    pool = ThreadPoolExecutor()
    try:
        yield [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently, so that a small table does not leave the cluster idle.

    Waits for all actions to finish before returning or raising. Raises the error of the first failed item, if any.
    """
    with in_background(spark, action, items) as futures:
        wait(futures)
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run zero-argument callables concurrently, with the same semantics as ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
    )
