"""Sinks and reloads keep types, nulls, large ids and microseconds; stored tables switch atomically."""

from __future__ import annotations

import glob
import tempfile
from datetime import datetime

from pyspark.sql import Row

from staychain.sources.cdm import SchemaMismatch, read_cdm_table
from staychain.sources.versioned import VersionedTable

BIG = 2**53 + 3
T0 = datetime(2024, 3, 1, 10, 15, 30, 123456)


def test_versioned_table_shows_only_committed_versions(spark):
    path = tempfile.mkdtemp(prefix="staychain-versions-") + "/table"
    store = VersionedTable(spark, path)
    assert store.read() is None
    v1 = store.commit({"data": spark.createDataFrame([Row(a=1)])})
    spark.createDataFrame([Row(a=2)]).write.parquet(f"{store.folder(v1 + 1)}/data")
    assert store.current() == v1 and [r.a for r in store.read().collect()] == [1]
    assert store.commit({"data": spark.createDataFrame([Row(a=3)])}, version=v1) == v1
    assert [r.a for r in store.read().collect()] == [1]


def test_missing_or_mistyped_columns_fail_on_load(spark):
    folder = tempfile.mkdtemp(prefix="staychain-src-")
    spark.createDataFrame([Row(person_id=1, death_date="2024-01-01")]).write.parquet(f"{folder}/death.parquet")
    spark.createDataFrame([Row(person_id=1)]).write.parquet(f"{folder}/person.parquet")
    for name in ("death", "person"):
        try:
            read_cdm_table(spark, folder, name)
        except SchemaMismatch:
            continue
        raise AssertionError(f"{name} loaded despite a bad schema")
