"""Intermediate tables of multi-step jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickscope.session import remove_folder, run_folder

Store = Callable[[DataFrame, str], DataFrame]
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: lost executors
    do not lose it, its lineage is cut, and joins know its size."""
    return _write(df, run_folder(df.sparkSession, name))


@contextmanager
def temporary(spark: SparkSession) -> Iterator[Store]:
    """A function like ``stored`` whose tables are removed when the block ends.

    Queries that run in the block remove their shuffle files when they are done.
    Otherwise these stay until the driver happens to collect garbage, and a job of
    many steps holds the files of all its steps at once."""
    folders, before = [], spark.conf.get(SHUFFLE_CLEANUP, "false")

    def store(df: DataFrame, name: str) -> DataFrame:
        folders.append(run_folder(spark, name))
        return _write(df, folders[-1], "zstd")

    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield store
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
        for folder in folders:
            remove_folder(spark, folder)
