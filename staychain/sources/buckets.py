"""Stored results in buckets of persons, of which only touched ones are written anew.

A person's rows always fall in the same bucket. An update replaces the rows of some
persons: it writes their buckets to the folder of a new version, whose marker names the
folder of every bucket. All other buckets stay in the files of earlier versions. Readers
see the version before or after an update, never a mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staychain.sources.versioned import Attempt, VersionedTable, list_names

BUCKET = "bucket"


def bucket_of(n: int) -> Column:
    """The bucket, from 0 to ``n`` - 1, of a row's person_id."""
    return F.pmod(F.xxhash64("person_id"), F.lit(n)).cast("int")


class PersonBuckets(VersionedTable):
    """Tables with a person_id, stored together below ``path``; each update is a committed version."""

    def _rows(self, schema: T.StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _table(self, stored: dict) -> DataFrame:
        return self._rows(T.StructType.fromJson(stored["schema"]), sorted(stored["folders"].values()))

    def table(self, name: str) -> DataFrame | None:
        """The latest committed rows of the table ``name``; None where nothing is stored."""
        stored = self.metadata().get("tables", {}).get(name)
        return None if stored is None else self._table(stored)

    def update(
        self,
        attempt: Attempt,
        fresh: dict[str, DataFrame],
        persons: DataFrame | None,
        metadata: dict | None = None,
        buckets: int | None = None,
        write_more: Callable[[Attempt, dict[str, DataFrame]], None] | None = None,
    ) -> None:
        """Replace the rows of ``persons`` in every table by those of ``fresh`` and commit ``attempt``.

        ``persons`` holds distinct person ids; with None, ``fresh`` replaces whole tables. The
        first update sets the number of buckets, by default spark.sql.shuffle.partitions. Choose
        it so that a task can write a bucket. ``write_more`` gets the updated tables and may
        write further parts of the same version, such as reports on them.
        """
        before = self.metadata() if persons is not None else {}
        n = before.get("n_buckets") or buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        touched = set()
        if before:
            touched = {str(row[0]) for row in persons.select(bucket_of(n)).distinct().collect()}
        tables = {}
        for name, rows in fresh.items():
            stored = before.get("tables", {}).get(name, {"folders": {}})
            folders = stored["folders"]
            if touched & folders.keys():
                kept = self._rows(rows.schema, [folders[b] for b in sorted(touched & folders.keys())])
                rows = kept.join(persons, "person_id", "left_anti").select(*rows.columns).unionByName(rows)
            written = attempt.write(name, rows.repartition(n, bucket_of(n)).withColumn(BUCKET, bucket_of(n)), partition_by=[BUCKET])
            new = {f.split("=")[1]: f"{written}/{f}" for f in list_names(self.spark, written) if f.startswith(f"{BUCKET}=")}
            tables[name] = {"schema": rows.schema.jsonValue(), "folders": {b: f for b, f in folders.items() if b not in touched} | new}
        if write_more is not None:
            write_more(attempt, {name: self._table(stored) for name, stored in tables.items()})
        attempt.commit({**(metadata or {}), "n_buckets": n, "tables": tables})
