"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from staychain.session import prepare, work_folder
from staychain.sources.versioned import _fs

# Spark's setting to remove the shuffle files of a query as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the tables stored on the way to a result, while one is worked out.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below the folder ``source``."""
    return prepare(spark).read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder, and read from there.

    Later steps read the file instead of repeating the work, and a lost
    executor costs only its own tasks. Shuffle files behind the table go once it is
    written, so that a job of many steps holds those of one step at a time.
    """
    spark, path = df.sparkSession, work_folder(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    if (folders := _on_the_way.get()) is not None:
        folders.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The table that ``make`` returns, stored; tables that ``make`` stored on the way to it are removed then.

    Nothing but the result may be read from these tables later.
    """
    folders: list[str] = []
    outer = _on_the_way.set(folders)
    try:
        df = make()
    finally:
        _on_the_way.reset(outer)
    result = stored(df, name)
    for folder in folders:
        files, at = _fs(df.sparkSession, folder)
        files.delete(at, True)
    return result
