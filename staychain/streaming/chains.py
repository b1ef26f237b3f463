"""Structured Streaming: keep chains, markers and first-day glucose current as rows arrive.

Source tables arrive as files in a landing folder per table. One streaming
query reads every streamed table (their rows are unioned into one wide
frame tagged with the table name) and, for each micro-batch:

1. writes the batch's rows of each table as log parts of the version
   numbered after the batch;
2. finds the persons the batch touches;
3. recomputes the result for those persons from all logs so far and replaces
   their rows in the same version, which is then committed; buckets without
   such persons keep their files. A replayed batch whose version is committed is
   skipped; one that was cut short starts a fresh attempt.

A late row can merge, split or renumber a person's chains, so the person's
rows are recomputed and replaced, never appended. Progress lives in the
query's checkpoint folder: a restart resumes after the last finished batch
and neither loses nor double-counts rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain import presets
from staychain.plans.cohort import glucose_hold_durations, glucose_readings, twa_glucose
from staychain.plans.concepts import build_concept_sets
from staychain.plans.episodes import chain_windows
from staychain.plans.markers import chain_markers
from staychain.plans.refresh import Settings, restrict
from staychain.session import materialize
from staychain.sources.buckets import PersonBuckets
from staychain.sources.cdm import CdmFrames, conform, load_cdm
from staychain.sources.schemas import CDM_SCHEMAS
from staychain.sources.versioned import Attempt, exists, read_text


def stream_tables(spark: SparkSession, landing: dict[str, str], max_files: int = 1) -> DataFrame:
    """One stream of the rows of every landing folder, tagged with ``table_name``.

    Each table is read with its declared schema, so a folder may still be empty;
    columns of other tables are null in its rows.
    """
    frames = []
    for table, folder in landing.items():
        stream = spark.readStream.schema(CDM_SCHEMAS[table]).option(
            "maxFilesPerTrigger", max_files
        ).parquet(folder)
        frames.append(conform(stream, CDM_SCHEMAS[table], table).withColumn("table_name", F.lit(table)))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


class StreamedResult:
    """The stored result of a streaming job: one committed version per micro-batch.

    Each version holds the batch's rows of every streamed table (its log
    parts) and the result after the batch; the logs of all committed
    versions together are every row processed so far.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: Sequence[str]):
        self.spark = spark
        self.tables = tuple(tables)
        self.store = PersonBuckets(spark, f"{folder.rstrip('/')}/result")
        self._committed: dict[int, str] = {}

    def log_paths(self, table: str) -> list[str]:
        paths = []
        for v in self.store.versions():
            if v not in self._committed:
                self._committed[v] = self.store.part_path("", v).rstrip("/")
            paths.append(f"{self._committed[v]}/log_{table}")
        return paths

    def logs(self, attempt: Attempt | None = None) -> dict[str, DataFrame]:
        """Every processed row of each table, with the rows of an uncommitted attempt added."""
        out = {}
        for table in self.tables:
            paths = self.log_paths(table) + ([attempt.path(f"log_{table}")] if attempt else [])
            schema = CDM_SCHEMAS[table]
            out[table] = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return out

    def append(self, attempt: Attempt, batch: DataFrame) -> None:
        for table in self.tables:
            rows = batch.where(F.col("table_name") == table).select(*CDM_SCHEMAS[table].fieldNames())
            # Sorted by person so that row-group statistics let later person filters skip data.
            attempt.write(f"log_{table}", rows.sortWithinPartitions("person_id"))


def _stream_id(spark: SparkSession, checkpoint: str) -> str | None:
    """The id that Spark gave the stream of a checkpoint folder; None for a new folder."""
    path = f"{checkpoint.rstrip('/')}/metadata"
    return json.loads(read_text(spark, path))["id"] if exists(spark, path) else None


def run_stream(
    spark: SparkSession,
    landing: dict[str, str],
    folder: str,
    static: dict[str, DataFrame],
    build: Callable[[CdmFrames], DataFrame],
    checkpoint: str | None = None,
    max_files: int = 1,
) -> DataFrame:
    """Process everything now in the landing folders, keeping the result current per batch.

    ``static`` holds tables read in full before streaming (the vocabulary, or
    visits for the glucose job). ``build`` computes the result for a bundle of
    tables restricted to some persons. Each batch takes ``max_files`` files of each
    table at most. Returns the latest committed result.

    A result can only be continued with the checkpoint that it was made with: with
    another one, rows could be counted twice or left out. Raises ``ValueError`` then.
    """
    result = StreamedResult(spark, folder, tuple(landing))
    checkpoint = checkpoint or f"{folder}/checkpoint"
    if result.store.current() is not None and result.store.metadata().get("stream") != _stream_id(spark, checkpoint):
        raise ValueError(f"the result in {folder} was made with another checkpoint than {checkpoint}")
    person_tables = [t for t in landing if "person_id" in CDM_SCHEMAS[t].fieldNames()]

    def process(batch: DataFrame, batch_id: int) -> None:
        attempt = result.store.begin(batch_id + 1)
        if attempt is None:
            return
        batch = batch.persist()
        try:
            result.append(attempt, batch)
            persons = materialize(batch.select("person_id").where(F.col("person_id").isNotNull()).distinct())
        finally:
            batch.unpersist()
        frames = CdmFrames(spark, {**static, **result.logs(attempt)})
        fresh = build(restrict(frames, persons, person_tables))
        result.store.update(attempt, {"data": fresh}, persons, {"batch": batch_id, "stream": _stream_id(spark, checkpoint)})

    query = (
        stream_tables(spark, landing, max_files)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = result.store.table("data")
    return build(CdmFrames(spark, {**static, **result.logs()})) if stored is None else stored


def _vocabulary(cdm) -> dict[str, DataFrame]:
    return {"concept": cdm.concept, "concept_ancestor": cdm.concept_ancestor}


def streaming_chain_windows(spark: SparkSession, source: str, landing: str, folder: str, gap_hours: float = presets.GAP_HOURS,
                            max_files: int = 1) -> DataFrame:
    """Chains kept current as visit rows arrive in ``landing``, ``max_files`` files at a time."""
    cdm = load_cdm(spark, source)
    return run_stream(
        spark, {"visit_occurrence": landing}, folder, _vocabulary(cdm),
        lambda frames: chain_windows(frames.visit_occurrence, gap_hours), max_files=max_files,
    )


def streaming_chain_markers(
    spark: SparkSession, source: str, landing: dict[str, str], folder: str, settings: Settings = Settings(), max_files: int = 1
) -> DataFrame:
    """The 21-column chain table kept current as visits and clinical events arrive.

    Each batch takes ``max_files`` files of each table at most. The concept sets are built once from the vocabulary before streaming.
    """
    cdm = load_cdm(spark, source)
    sets = build_concept_sets(cdm)
    return run_stream(
        spark, landing, folder, _vocabulary(cdm),
        lambda frames: chain_markers(frames, sets=sets, **asdict(settings)), max_files=max_files,
    )


def streaming_glucose_twa(spark: SparkSession, source: str, landing: str, folder: str, max_files: int = 1) -> DataFrame:
    """First-day time-weighted glucose per chain kept current as readings arrive.

    Visits are read in full first; measurement rows stream in, ``max_files`` files at a time.
    """
    cdm = load_cdm(spark, source)

    def build(frames: CdmFrames) -> DataFrame:
        visits = cdm.visit_occurrence.join(frames.measurement.select("person_id").distinct(), "person_id", "left_semi")
        chains = chain_windows(visits)
        return twa_glucose(glucose_hold_durations(glucose_readings(chains, frames.measurement)))

    return run_stream(spark, {"measurement": landing}, folder, _vocabulary(cdm), build, max_files=max_files)
