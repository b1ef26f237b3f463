"""Documents whose sets of word n-grams are nearly equal, found exactly.

Hashes of n-grams are split into as many ranges (segments) as two similar sets
can differ in, plus spares. Differences cannot reach every segment, so similar
sets agree on some whole segment. Only hashes of segments are shuffled. Sets too
small for that agree after at most one deletion. What shares a segment is then
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain.llm.hashing import mix, shingle_set, word_hashes
from staychain.llm.linking import Elements, linked_groups
from staychain.llm.tables import read_table, stored

# Sets are partitioned alike within a band of sizes; a band's upper end is this many times its lower end.
BAND_RATIO = 1.4


def _bands() -> np.ndarray:
    ends = [1]
    while ends[-1] < 2**40:
        ends.append(max(ends[-1] + 1, int(ends[-1] * BAND_RATIO)))
    return np.array(ends)


BANDS = _bands()


def spare_frequent(sixteenths):
    """How many of its most frequent segments a set may leave out, by sixteenths of the differences allowed."""
    return 2 + sixteenths


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the segments under which a set of n-grams is looked up.

    For each band that can hold the smaller set of a similar pair, with at most
    d differences: d + 1 segments and spares. A set leaves out its smallest
    segments, one for each spare of the first kind; those left are allocated by
    frequency later. Where d is 1, the whole set and each set with one n-gram
    less stand in for segments.
    """
    n, out = len(hashes), []
    tokens = mix(hashes + np.uint64(1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens)])
    first, last = np.searchsorted(BANDS, [-(-percent * n // 100), n])
    for band in range(first, last + 1):
        d = int(BANDS[band]) * (100 - percent) // percent
        salt = np.uint64(band << 40)
        if d == 1:
            out.append(mix(np.append(sums[-1] - tokens, sums[-1]) + salt))
        elif d > 1:
            count = d + 1 + (d + 1) // 2 + spare_frequent(d // 16)
            limits = (np.arange(count + 1) * (2.0**64 / count))[1:-1].astype(np.uint64)
            ends = np.concatenate([[0], np.searchsorted(hashes, limits), [n]])
            content, sizes = sums[ends[1:]] - sums[ends[:-1]], np.diff(ends)
            kept = np.lexsort((content, sizes))[(d + 1) // 2 :]
            out.append(mix(content[kept] + mix(kept.astype(np.uint64) + salt)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _long_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _sets(docs: DataFrame, width: int, percent: int | None) -> DataFrame:
    """(doc_id, n_shingles, set_key, hashes): the set's signatures, or without ``percent`` the set itself."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = [shingle_set(word_hashes(t or b""), width) for t in batch.column(1).cast(pa.binary()).to_pylist()]
                keys = np.array([mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s))]))[0] for s in found], np.uint64)
                lists = found if percent is None else [signatures(s, percent) for s in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in found], pa.int64()), pa.array(keys.view(np.int64)), _long_lists(lists)],
                    ["doc_id", "n_shingles", "set_key", "hashes"])

    return docs.mapInArrow(convert, "doc_id long, n_shingles long, set_key long, hashes array<long>")


def _load_sets(items: DataFrame, rows: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(item, content): the set of n-grams for each of the set keys ``items``, from one document that has it."""
    chosen = rows.join(items, rows["set_key"] == items["item"]).groupBy("set_key").agg(F.min("doc_id").alias("chosen"))
    wanted = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen"]), "left_semi")
    return _sets(wanted, width, None).select(F.col("set_key").alias("item"), F.col("hashes").alias("content"))


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents joined by links between similar texts.

    ``docs`` has doc_id (long) and text; other columns are ignored. Words are
    runs of characters other than ASCII white space, with A-Z in lower case. A
    document's set holds its distinct runs of ``width`` words; a text with fewer
    words is one run. Two documents link when the intersection of their sets has
    at least ``percent`` hundredths of the union.

    Returns one row per row of ``docs``: doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to. Null and empty texts link with nothing and
    keep their own id. Repeated rows are copies of each other. Rows without a
    doc_id link like others and never name a component. Sets are compared by
    64-bit hashes of n-grams.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(_sets(docs, width, percent), "ngram-signatures")
    rows = sets.select("doc_id", "n_shingles", "set_key")
    differences = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    spare = F.when(differences > 1, spare_frequent(F.floor(differences / 16))).otherwise(0)
    index = sets.select(F.col("set_key").alias("item"), F.col("hashes").alias("signatures"), spare.alias("spare"))
    common = F.size(F.array_intersect("content_a", "content_b"))
    union = F.size("content_a") + F.size("content_b") - common
    # Of a union of n, similar sets differ in n * (100 - percent) / 100 at most.
    elements = Elements(lambda content: content, lambda size: size * (100 - percent) / (100 + percent), 1 + 100 / percent)
    groups = linked_groups(index, lambda items: _load_sets(items, rows, docs, width), 100 * common >= percent * union, elements)

    labelled = rows.join(groups, rows["set_key"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_key").alias("component"))
    least = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def run_jaccard_components(spark: SparkSession, source: str) -> DataFrame:
    """Groups of ``documents`` that share nine tenths of their runs of three words."""
    return jaccard_components(read_table(spark, source, "documents"), width=3, percent=90)
