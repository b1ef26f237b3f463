"""A refresh rewrites only the buckets of persons whose rows arrived."""

from __future__ import annotations

import pytest

from staychain.plans.refresh import VOCABULARY, Settings, refresh_chain_table
from staychain.session import work_folder
from staychain.sources.cdm import CDM_TABLES
from staychain.sources.versioned import VersionedTable
from tests.conftest import at, table, visit, vocabulary_tables


def append(spark, source, **rows):
    for name in CDM_TABLES:
        if name in rows or name not in VOCABULARY:
            table(spark, name, rows.get(name, [])).coalesce(1).write.mode("append").parquet(f"{source}/{name}")


@pytest.fixture
def source(spark):
    """Twenty persons with a visit each."""
    folder = work_folder(spark, "refresh-source")
    append(spark, folder, **vocabulary_tables(), visit_occurrence=[visit(p, at(0), at(10), person=p) for p in range(20)],
           person=[{"person_id": p, "year_of_birth": 1960} for p in range(20)])
    return folder


def bucket_folders(spark, path, name="chains"):
    return VersionedTable(spark, path).metadata()["tables"][name]["folders"]


def test_one_changed_person_leaves_other_buckets_alone(spark, source):
    path = work_folder(spark, "refresh-buckets")
    assert refresh_chain_table(spark, source, path, buckets=6).count() == 20
    before = bucket_folders(spark, path)
    # Nine hours after the first visit: a chain of its own, unless the gap allowed is longer.
    append(spark, source, visit_occurrence=[visit(100, at(19), at(30), person=7)])
    chains = refresh_chain_table(spark, source, path)
    after = bucket_folders(spark, path)
    assert sorted(r.person_id for r in chains.collect()) == sorted([*range(20), 7])
    assert len(before) > 2 and sum(after[b] != before[b] for b in after) == 1
    again = refresh_chain_table(spark, source, path)
    assert bucket_folders(spark, path) == after and again.count() == 21
    assert refresh_chain_table(spark, source, path, Settings(gap_hours=12)).count() == 20


def test_changed_files_lead_to_a_full_run(spark, source):
    path = work_folder(spark, "refresh-rewritten")
    refresh_chain_table(spark, source, path, buckets=3)
    # The same table delivered anew, without most of its rows.
    table(spark, "visit_occurrence", [visit(1, at(0), at(10), person=1)]).write.mode("overwrite").parquet(f"{source}/visit_occurrence")
    assert [r.person_id for r in refresh_chain_table(spark, source, path).collect()] == [1]
