"""Finding passages of benchmark items in documents, also with small changes.

A window may start at any character of an item. One that occurs in a text within e
edits shares a known number of its q-grams with it, all on neighbouring diagonals
(position in the text less position in the item). Stretches of text with fewer
known q-grams are skipped; of the others, windows with enough q-grams in one band of
diagonals are aligned, all at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain.llm.edits import edits_in_bands
from staychain.llm.tables import read_table

Q = 8
WINDOW, EDITS = 80, 5
LEAST_CHARS = 24
# Characters of benchmark text held in a task at a time; a larger benchmark takes several passes over the documents.
PASS_CHARS = 2_000_000
_FILTER_BITS = 20


def _letters() -> np.ndarray:
    """For each code point of the basic plane its lower-case letter or digit; 32 for anything else."""
    lowered = (chr(c).lower()[0] for c in range(65536))
    return np.array([ord(c) if c.isalnum() else 32 for c in lowered], np.uint32)


_LETTERS = _letters()


def normalised(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits of ``text`` in lower case, one space for what is between; and where each stood."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 65536, _LETTERS[np.minimum(codes, 65535)], codes)
    space = codes == 32
    keep = np.flatnonzero(~space | np.append(False, ~space[:-1]))
    return codes[keep].astype(np.int64), keep


def _grams(codes: np.ndarray) -> np.ndarray:
    """A number for each run of Q characters, of which it has the lowest eight bits each."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray((len(codes) - Q + 1,), "<u8", codes.astype(np.uint8).tobytes(), strides=(1,)).copy()


def _slot(grams: np.ndarray) -> np.ndarray:
    return grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _FILTER_BITS)


def edits_for(length):
    return length * EDITS // WINDOW


def _covered(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers from ``first`` to ``last`` of any range, each once; both ends ascend from range to range."""
    first = np.maximum(first, np.append(first[:1], last[:-1] + 1))
    sizes = np.maximum(last - first + 1, 0)
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Windows:
    """All windows of some items, indexed by q-gram.

    The items stand in one array, so far apart that no window reaches two of them.
    """

    def __init__(self, items: list[tuple[int, str]]):
        texts = [(item, codes) for item, codes in ((item, normalised(text)[0]) for item, text in items) if len(codes) >= LEAST_CHARS]
        self.items = np.array([item for item, _ in texts], np.int64)
        self.ends = np.cumsum([len(codes) + WINDOW for _, codes in texts], dtype=np.int64) - WINDOW
        sizes = np.array([len(codes) for _, codes in texts], np.int64)
        self.begins, self.lengths = self.ends - sizes, np.minimum(sizes, WINDOW)
        # An edit spoils at most Q of a window's q-grams.
        self.needed = self.lengths + 1 - Q * (edits_for(self.lengths) + 1)
        self.codes = np.full(self.ends[-1] + WINDOW if texts else 0, -2, np.int64)
        for begin, (_, codes) in zip(self.begins, texts):
            self.codes[begin : begin + len(codes)] = codes
        every = np.concatenate([*(_grams(codes) for _, codes in texts), np.zeros(0, np.uint64)])
        places = np.concatenate([*(begin + np.arange(len(codes) - Q + 1) for begin, (_, codes) in zip(self.begins, texts)), np.zeros(0, np.int64)])
        order = np.argsort(every, kind="stable")
        self.places = places[order]
        self.grams, self.first = np.unique(every[order], return_index=True)
        self.first = np.append(self.first, len(every))
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[_slot(self.grams)] = True

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of each item found in ``text``, with the stretch that its windows cover."""
        codes, places = normalised(text)
        grams = _grams(codes)
        if not len(self.grams) or not len(grams):
            return []
        known = self.known[_slot(grams)]
        span, least = WINDOW + EDITS - Q + 1, self.needed.min()
        before = np.concatenate([np.zeros(span, np.int64), np.cumsum(known), np.full(span, known.sum())])
        dense = before[span:] - before[:-span] >= least
        if not dense.any():
            return []
        reach = np.concatenate([[0], np.cumsum(dense)])
        at = np.flatnonzero(known & (reach[span : span + len(grams)] > reach[: len(grams)]))
        index = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[index] == grams[at]
        at, index = at[same], index[same]
        counts = self.first[index + 1] - self.first[index]
        place = self.places[np.repeat(self.first[index] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        step, total = EDITS + 1, len(self.codes)
        # Bands are two steps wide and begin at every step, so that one of them holds all diagonals of an alignment.
        band = (np.repeat(at, counts) - place + total) // step
        # A cell is a place in the items, seen in one band.
        cells = np.sort(np.concatenate([band * total + place, (band + 1) * total + place]))
        item = np.searchsorted(self.ends, cells % total, side="right")
        final = np.arange(len(cells)) + self.needed[item] - 1
        room = self.lengths[item] - Q
        enough = np.flatnonzero(final < len(cells))
        enough = enough[cells[final[enough]] - cells[enough] <= room[enough]]
        # Windows that hold these q-grams begin between the first one and as far before the last one as a window reaches.
        item, origin = item[enough], cells[enough] - cells[enough] % total
        begins = np.maximum(cells[final[enough]] - room[enough], origin + self.begins[item])
        starts = _covered(begins, np.minimum(cells[enough], origin + self.ends[item] - self.lengths[item]))
        item = np.searchsorted(self.ends, starts % total, side="right")
        found: dict[int, tuple[int, int, int]] = {}
        for length in np.unique(self.lengths[item]).tolist():
            chosen = self.lengths[item] == length
            begin, owner = starts[chosen], self.items[item[chosen]]
            faced = _covered(begin, begin + length - 1)
            shift = lambda cell: (cell // total - 1) * step - total + cell % total
            edits = edits_in_bands(self.codes[faced % total], codes, shift(faced), 2 * step, np.searchsorted(faced, begin), length, edits_for(length))
            right = edits <= edits_for(length)
            start, owner, edits = shift(begin[right]), owner[right], edits[right]
            final = places[np.minimum(start + 2 * step + length, len(places)) - 1] + 1
            start = places[np.clip(start, 0, len(places) - 1)]
            for one in np.unique(owner).tolist():
                own = owner == one
                here = int(start[own].min()), int(final[own].max()), int(edits[own].min())
                old = found.get(one, here)
                found[one] = min(here[0], old[0]), max(here[1], old[1]), min(here[2], old[2])
        return [(item, *rest) for item, rest in sorted(found.items())]


def _passes(benchmark: DataFrame) -> Iterator[Windows]:
    """The benchmark in parts of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null and item_id is not null")
    parts = -(-int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS)
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield Windows([tuple(r) for r in chosen.collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits) for each item of ``benchmark`` of which a document holds a passage.

    A passage is any 80 characters of an item (or a whole shorter item of at least 24) that
    stand in the text within 5 edits (fewer for shorter ones). Case and all but letters
    and digits are ignored. Start and end (code points of the text) enclose all windows of
    the item found, to within some characters. ``docs`` has doc_id and text; ``benchmark``
    has item_id and text; other columns are ignored. Null texts and ids of items match
    nothing. Repeated rows are reported again.
    """
    names = ["doc_id", "item_id", "start", "end", "edits"]
    schema = ", ".join(f"{n} long" for n in names)
    out = docs.sparkSession.createDataFrame([], schema)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    for windows in _passes(benchmark):

        def convert(batches, windows=windows):
            for batch in batches:
                rows = [(doc, *leak) for doc, text in zip(*(c.to_pylist() for c in batch.columns)) if text for leak in windows.search(text)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], names)

        out = out.unionByName(docs.mapInArrow(convert, schema))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Those rows of ``docs`` (with text, and any other columns) that hold no passage of ``benchmark``."""
    for windows in _passes(benchmark):

        def convert(batches, windows=windows):
            for batch in batches:
                yield batch.filter(pa.array([not (t and windows.search(t)) for t in batch.column("text").to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(convert, docs.schema)
    return docs


def run_benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """The passages of ``benchmark`` that stand in ``documents``."""
    return find_leaks(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
