"""Stretches of a text that repeat the same words over and over.

A run is a longest stretch of words that are the same as the words one period before. It
holds a square, its first two periods. Squares are caught while words are appended: every
completed block of 1, 2, 4 and so on words is a catcher, and each appended word has
the words that end with it compared with two catchers of their number. Equal words at a
distance are a square's sign; they are extended both ways and merge into runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staychain.llm.hashing import Prefixes, mix

LEAST_WORDS = 12
# Words of several texts that are searched together.
SLICE_WORDS = 300_000
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _common(prefixes: Prefixes, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, forwards or (``step`` -1) backwards; ``most`` at most."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        x, y = (a, b) if step > 0 else (a - middle, b - middle)
        same = prefixes.slices(x, x + middle) == prefixes.slices(y, y + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def find_runs(words: np.ndarray, least: int = LEAST_WORDS, longest: int | None = None) -> np.ndarray:
    """Rows of start, length and smallest period for the runs in ``words``, by start, then period.

    ``words`` are 64-bit hashes. A run has ``least`` words and two periods or more.
    ``longest`` bounds the length of a run where that is known.
    """
    n, runs = len(words), np.empty((0, 3), np.int64)
    longest = n if longest is None else longest
    prefixes, hashes, size = Prefixes(words), words, 1
    # A square with a period of 2 * size - 1 words or more covers a whole block of that size with each half.
    while 3 * size - 1 <= longest:
        blocks = np.repeat(hashes[::size], size)
        covered = np.zeros(n + 1, np.int64)
        known = runs[runs[:, 2] <= size]
        np.maximum.at(covered, known[:, 0], known[:, 0] + known[:, 1])
        covered = np.maximum.accumulate(covered)
        for nearest in (2 * size - 1, 3 * size - 1):
            hits = np.flatnonzero(hashes[nearest:] == blocks[: max(0, len(hashes) - nearest)])
            block, at = hits // size * size, hits + nearest
            # Inside a run of a short period, a block only recurs at multiples of that period.
            new = covered[block] < at + size
            block, at = block[new], at[new]
            start = block - _common(prefixes, block, at, block, -1)
            end = at + _common(prefixes, block, at, n - at, 1)
            caught = np.stack([start, end - start, at - block], 1)
            runs = np.concatenate([runs, caught[caught[:, 1] >= np.maximum(least, 2 * caught[:, 2])]])
        # Of the periods of one stretch the smallest counts.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(1))[: len(runs)]]
        hashes = mix(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:])
        size *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(texts: list[list[bytes]], least: int) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    sizes = np.array([len(words) for words in texts], np.int64)
    # After each text stands a word of its own, which ends all runs.
    offsets = np.append(0, np.cumsum(sizes + 1))
    stream = mix(np.arange(offsets[-1], dtype=np.uint64))
    for words, at in zip(texts, offsets):
        stream[at : at + len(words)] = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = find_runs(stream, least, int(sizes.max(initial=0)))
    first = np.searchsorted(runs[:, 0], offsets)
    return [runs[a:b] - [at, 0, 0] for a, b, at in zip(first, first[1:], offsets)]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that follow the first period of a run."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of ``docs``.

    ``docs`` has doc_id and text; other columns are ignored. Words are what ASCII white space
    separates; case counts. ``runs`` lists start (a word's number from 0), length and smallest period of
    every run of ``least`` words and two periods or more. ``collapsed`` is the text with each run
    cut to its first period and its words joined by single spaces. Texts that are null, empty or
    white space have no runs and an empty ``collapsed``. Texts of any length are searched
    whole, in time n log n. Repeated rows have a row each. Words with equal 64-bit hashes count as equal.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, column = 0, batch.column("text")
            while at < len(column):
                texts, size = [], 0
                while at + len(texts) < len(column) and size < SLICE_WORDS:
                    texts.append((column[at + len(texts)].as_py() or b"").split())
                    size += len(texts[-1])
                runs = _runs_of_texts(texts, least)
                ends = np.append(0, np.cumsum([len(r) for r in runs]))
                together = np.concatenate(runs)
                structs = pa.StructArray.from_arrays([pa.array(together[:, i]) for i in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
                     pa.array(map(_collapsed, texts, runs), pa.binary())], ["doc_id", "runs", "collapsed"])
                at += len(texts)

    docs = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    found = docs.mapInArrow(search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def _lines(runs: str) -> Column:
    return F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per text: its number of runs, the longest one, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period; without runs
    its columns are null.
    """
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    longest = F.col("longest")
    return periodic_runs(docs).withColumn("longest", F.array_max(order)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-longest["start"]).alias("start"), longest["length"].alias("length"),
        (-longest["period"]).alias("period"), F.floor(1000 * longest["length"] / -longest["period"]).alias("exponent_milli"),
        F.sha2(_lines("runs"), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
