"""From raw documents to a training mix, in stages that each write their result.

``STAGES`` names the stages in order. Each takes the Spark session, the documents kept
so far and the folder of input tables, and returns the documents it keeps with the
columns they came with; the last returns the pieces of the mix.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain.llm.decontaminate import without_leaks
from staychain.llm.jaccard_join import jaccard_components
from staychain.llm.language_id import identify, train
from staychain.llm.line_dedup import remove_repeated_lines
from staychain.llm.source_mix import mixed_texts
from staychain.llm.tables import read_table, stored_result


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the corpus; without letters or unlike all languages, they go."""
    whole = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    return identify(whole, train(docs)).where("accepted").select("document.*")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier one; those with nothing else go."""
    # Kept apart, so that no column of the documents meets one that is added.
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = remove_repeated_lines(docs.select("doc_id", "text", rest.alias("document"))).where("removed_lines = 0 or trim(text) <> ''")
    return found.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Repeated rows of that document become one. Documents without words, or without a
    doc_id to choose by, stay.
    """
    groups = jaccard_components(docs, width=5, percent=80).where("doc_id <> component_id").select("doc_id").distinct()
    rest = docs.join(groups, "doc_id", "left_anti").select(*docs.columns)
    return rest.dropDuplicates()


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of a mix in which sources weigh 3, 1 and 2 in turn, one and a half times as long as all texts."""
    return mixed_texts(docs, [3, 1, 2])


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", one_of_each),
    ("benchmarks", unseen_benchmarks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_result(partial(stage, spark, docs, sf_dir), f"pipeline-{name}")
    return docs
