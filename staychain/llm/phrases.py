"""Phrases whose words stand together more often than their parts suggest.

Frequent runs of words are found in passes of growing length: a run counts only if
its shorter parts were frequent. Each pass keeps a Misra-Gries summary for every hash
partition, whose counters lose less than the least frequency in all. No run of that
frequency can fall out of such a summary. A last pass counts the survivors exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staychain.llm.hashing import Prefixes, mix
from staychain.llm.tables import read_table, stored

UNKNOWN = "und"
# What ends a piece of text, and what separates words within one.
PIECE_ENDS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
# Survivors are marked in a bitmap of this many bits, whatever their number. Runs that share
# a bit with a survivor cost time and are counted out in the end.
FILTER_BITS = 27
SLICE_BYTES, HELD_KEYS, HELD_PHRASES = 4_000_000, 4_000_000, 200_000
# Counters that a summary may hold before any of them lose; fewer stay then.
COUNTERS = 2_000_000

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
_IN_WORD = ~np.isin(np.arange(256), list(PIECE_ENDS + SPACES))


class Words:
    """The words of some texts as arrays; ``keys`` tells runs of words of one language apart."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        self.text = b"".join(t + b"\n" for t in texts).lower()
        data = np.frombuffer(self.text, np.uint8)
        edges = np.diff(np.concatenate([[False], _IN_WORD[data]]).astype(np.int8), append=0)
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.words = Prefixes(_BYTE_VALUES[data]).slices(self.starts, self.ends)
        self.pieces = np.cumsum(_ENDS[data])[self.starts]
        self.langs = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(self.starts, np.cumsum([0] + [len(t) + 1 for t in texts]))))
        known = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
        self.seeds = np.array([known[lang] for lang in langs], np.uint64)[self.langs]

    def keys(self, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, keys and whether each is whole, for the runs of 1 to ``most`` words at each word."""
        keys = mix(self.words ^ self.seeds)
        yield 1, keys, np.ones(len(keys), bool)
        for length in range(2, most + 1):
            keys = mix(keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.words[length - 1 :])
            yield length, keys, self.pieces[: len(keys)] == self.pieces[length - 1 :]


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[str]]]:
    """Texts and languages in slices of bounded size."""
    for batch in batches:
        texts, langs, size = [], [], 0
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            texts.append(text.as_py())
            langs.append(lang)
            size += len(texts[-1])
            if size >= SLICE_BYTES:
                yield texts, langs
                texts, langs, size = [], [], 0
        if texts:
            yield texts, langs


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = keys >> np.uint64(64 - FILTER_BITS)
    return bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 == 1


def _add_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, n, len(keys)).astype(np.int64)


def _count_keys(texts: DataFrame, shortest: int, longest: int, bitmap: np.ndarray | None) -> DataFrame:
    """(key, n) as each task counts them, for runs of words whose parts of ``shortest`` - 1 words are all in ``bitmap``."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches):
        held, size = [], 0
        for part in _slices(batches):
            for length, keys, whole in Words(*part).keys(longest):
                if length == shortest - 1:
                    frequent = parts = whole & _marked(shared.value, keys)
                if length < shortest:
                    continue
                if shortest > 1:
                    # A run of frequent parts stays one if another such part follows.
                    frequent = frequent[:-1] & parts[length - shortest + 1 :]
                    whole = whole & frequent
                held.append(np.unique(keys[whole], return_counts=True))
                size += len(held[-1][0])
            if size > HELD_KEYS:
                held = [_add_up(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size > HELD_KEYS / 2:
                    yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["key", "n"])
                    held, size = [], 0
        if held:
            keys, n = _add_up(*map(np.concatenate, zip(*held)))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(count, "key bigint, n bigint")


def frequent_keys(counts: DataFrame, least: int, counters: int = COUNTERS) -> DataFrame:
    """Every key whose ``n`` add up to ``least`` or more; a few others may be among them.

    ``counts`` has key and n and is read once. Keys are dealt to hash partitions, as many as
    spark.sql.shuffle.partitions. Each holds a summary of at most ``counters``; twice as
    many whenever half of what they may still lose is lost.
    """
    n_parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def summarise(batches):
        keys, n, most, lost, spent = np.zeros(0, np.int64), np.zeros(0, np.int64), counters, 0, (least - 1) // 2
        new, size = [], 0

        def merge():
            nonlocal keys, n, most, lost, spent
            keys, n = _add_up(np.concatenate([keys, *(k for k, _ in new)]), np.concatenate([n, *(m for _, m in new)]))
            while len(keys) > most:
                # More than half of the counters lose as much, so that losses stay small.
                loss = np.partition(n, len(n) - most // 2 - 1)[len(n) - most // 2 - 1]
                if lost + loss <= spent:
                    keys, n, lost = keys[n > loss], n[n > loss] - loss, lost + loss
                else:
                    most, spent = 2 * most, spent + (least - 1 - spent) // 2

        for batch in batches:
            new.append([batch.column(name).to_numpy() for name in ("key", "n")])
            size += batch.num_rows
            if size > max(len(keys), counters // 2):
                merge()
                new, size = [], 0
        merge()
        yield pa.RecordBatch.from_arrays([pa.array(keys[n + lost >= least])], ["key"])

    return counts.repartition(n_parts, "key").mapInArrow(summarise, "key bigint")


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap with the first bits of each key marked: 16 MB, however many keys there are."""
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    chunks = keys.groupBy(F.shiftright(bit, 15).alias("chunk")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32767))).alias("bits"))
    bitmap = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for row in chunks.toLocalIterator():
        bitmap[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def _count_phrases(texts: DataFrame, longest: int, bitmap: np.ndarray) -> DataFrame:
    """(lang, length, phrase, n) of the runs of words in ``bitmap``, added up; length 0 has all words of a language."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def batch_of(held: Counter) -> pa.RecordBatch:
        columns = [*zip(*held), tuple(held.values())]
        types = pa.string(), pa.int32(), pa.binary(), pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "length", "phrase", "n"])

    def count(batches):
        held = Counter()
        for part, langs in _slices(batches):
            words = Words(part, langs)
            for i, n in zip(*np.unique(words.langs, return_counts=True)):
                held[langs[i], 0, b""] += int(n)
            for length, keys, whole in words.keys(longest):
                at = np.flatnonzero(whole & _marked(shared.value, keys))
                _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                for i, n in zip(at[first].tolist(), n.tolist()):
                    phrase = words.text[words.starts[i] : words.ends[i + length - 1]]
                    held[langs[words.langs[i]], length, phrase if length == 1 else b" ".join(phrase.split())] += n
            if len(held) > HELD_PHRASES:
                yield batch_of(held)
                held.clear()
        if held:
            yield batch_of(held)

    counted = texts.mapInArrow(count, "lang string, length int, phrase binary, n bigint")
    return counted.groupBy("lang", "length", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def frequent_runs(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """(lang, length, phrase, n) for each run of up to ``longest`` words that a language has ``least`` times or more.

    A row of length 0 has the number of all words of a language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    bitmap = None
    for shortest, most in ((1, 1), (2, 2), (3, longest)):
        if shortest <= longest:
            found = _bitmap(stored(frequent_keys(_count_keys(texts, shortest, min(most, longest), bitmap), least), "frequent-keys"))
            bitmap = found if bitmap is None else bitmap | found
    return _count_phrases(texts, longest, bitmap).where((F.col("length") == 0) | (F.col("n") >= least))


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, contained: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by score: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` has text and lang; other columns are ignored. Texts are cut into pieces at
    punctuation and line ends, and those into words at spaces; A-Z count as a-z. A phrase has 2
    to ``longest`` words and stands ``least`` times or more in its language (``a``), which has
    ``n`` words. Cut in two parts that stand ``l`` and ``r`` times, it scores 1000 * a * n / (l * r),
    rounded down, at its lowest cut. A phrase is left out if a longer one holds it
    and has ``contained`` percent of its occurrences. Equal scores go by ``a``, then by phrase.

    A null lang counts as ``und``. Null and empty texts have no words; repeated rows count each time.
    Runs of words are told apart by 64-bit hashes within a text slice, and by their words
    where counts are added up.
    """
    runs = stored(frequent_runs(docs, least, longest), "frequent-runs")
    totals = runs.where("length = 0").select("lang", F.col("n").alias("total"))
    runs = runs.where("length > 0")
    phrases = runs.where("length > 1").withColumnRenamed("n", "a")

    part_of = lambda name: runs.select("lang", F.col("phrase").alias(name), F.col("n").alias(f"n_{name}"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumn("first", _part(1, F.col("k"))).withColumn("rest", _part(F.col("k") + 1, F.col("length") - F.col("k")))
    cuts = cuts.join(part_of("first"), ["lang", "first"]).join(part_of("rest"), ["lang", "rest"]).join(totals, "lang")
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    # Products of counts can pass 64 bits.
    cuts = cuts.withColumn("above", (wide("a") * wide("total")) * 1000).withColumn("below", wide("n_first") * wide("n_rest"))
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", F.col("n_first").alias("l"), F.col("n_rest").alias("r"), F.col("total").alias("n")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")

    inner = phrases.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    inner = inner.select("lang", _part(F.col("at"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    scored = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("a")))

    # First the best of each share of a language, then the best of those.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_phrases(spark: SparkSession, source: str) -> DataFrame:
    """The most telling phrases of each language in ``documents``."""
    return mine_phrases(read_table(spark, source, "documents"))
