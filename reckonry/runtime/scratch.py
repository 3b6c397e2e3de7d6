"""Scratch space on shared storage, so intermediate results survive executor loss.

Scratch data is written to new directories under ``spark.checkpoint.dir``, and only those are ever deleted.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reckonry.runtime import files
from reckonry.runtime.session import is_local

# The scope is stored as a Spark local property so that threads started by ``map_concurrently`` inherit it.
_SCOPE_PROPERTY = "reckonry.scratchScope"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root_dir:
        return root_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="reckonry-")).as_uri())
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str, *, scoped: bool = True) -> str:
    """Create an empty shared directory, deleted on application exit or, if ``scoped``, when ``scratch_scope`` exits."""
    root_dir = _get_scratch_root(spark)
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    scratch_dir = (
        f"{scope_dir if scope_dir and scoped else root_dir}/{purpose}-{uuid4().hex}"
    )
    fs, hadoop_path = files.get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new, empty shared directory and delete it when the ``with`` block exits."""
    temp_dir = f"{_get_scratch_root(spark)}/{purpose}-{uuid4().hex}"
    fs, hadoop_path = files.get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's scratch data on exit. Results that read from it must be consumed inside the block."""
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    with temporary_folder(spark, "scope") as scope_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)


def materialize(
    df: DataFrame,
    directory: str | None = None,
    spark: SparkSession | None = None,
    *,
    compression: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet under ``directory`` (a new scratch directory by default) and read it back.

    This truncates the lineage, freezes nondeterministic values and gives Spark accurate size statistics. The
    result is bound to ``spark`` if provided, and otherwise to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = f"{directory or scratch_folder(spark, 'rows')}/{uuid4().hex}"
    df.write.options(**options or {}).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_measured(
    df: DataFrame,
    directory: str | None,
    options: Mapping[str, str] | None = None,
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, directory, options=options), observation.get
