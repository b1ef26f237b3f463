"""Naming the language of a text with a character model for each language.

The models are interpolated Kneser-Ney models over runs of four characters. Runs are
counted over all labelled texts; the probabilities of all languages are kept in arrays
sorted by run. The language whose model needs the fewest bits for a character wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from staychain.llm.tables import read_table, stored

ORDER, DISCOUNT = 4, 0.75
UNKNOWN = "und"
CHUNK_CHARS = 1_000_000


def _letter(code: int) -> int:
    """A number from 1 to 255 for a letter, the same for both cases; 0 for anything else."""
    return 1 + ord(chr(code).lower()[0]) % 255 if chr(code).isalpha() else 0


# Those of the basic plane.
_LETTERS = np.array([_letter(c) for c in range(65536)], np.uint8)


def _letters(codes: np.ndarray) -> np.ndarray:
    """The number of each code point's letter."""
    letters = _LETTERS[np.minimum(codes, 65535)].astype(np.uint32)
    beyond = np.flatnonzero(codes > 65535)
    if len(beyond):
        kinds, place = np.unique(codes[beyond], return_inverse=True)
        letters[beyond] = np.array([_letter(c) for c in kinds.tolist()], np.uint32)[place]
    return letters


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The run of four that ends at each letter or word end, as a number; and where each text's runs end.

    Anything but letters counts as one word end. Before a text stand word ends.
    """
    codes = np.frombuffer("".join((t or "") + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters(codes)
    keep = (letters > 0) | np.append(False, letters[:-1] > 0)
    ends = np.cumsum(keep)[np.cumsum([len(t or "") + 1 for t in texts]) - 1]
    letters = letters[keep]
    runs, starts = letters.copy(), np.append(0, ends[:-1])
    for back in range(1, ORDER):
        earlier = np.append(np.zeros(back, np.uint32), letters)[: len(letters)]
        for i in range(back):
            earlier[np.minimum(starts + i, len(letters) - 1)[starts + i < ends]] = 0
        runs |= earlier << np.uint32(8 * back)
    return runs, ends


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """The rows of ``batch`` in slices of bounded text."""
    texts, at = batch.column("text").to_pylist(), 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end] or "") <= CHUNK_CHARS):
            size += len(texts[end] or "")
            end += 1
        yield batch.slice(at, end - at), texts[at:end]
        at = end


def count_runs(docs: DataFrame) -> DataFrame:
    """(lang, run, n): how often each run of characters occurs in the texts of each language."""

    def convert(batches):
        for whole in batches:
            for batch, texts in _slices(whole):
                langs = np.array(batch.column("lang").to_pylist(), object)
                for lang in sorted(set(langs)):
                    runs, n = np.unique(letter_runs([t for t, l in zip(texts, langs) if l == lang])[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs.astype(np.int64)), pa.array(n)], ["lang", "run", "n"])

    texts = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where("lang is not null and text is not null")
    return texts.mapInArrow(convert, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


class LanguageModels:
    """Character models of several languages, in one sorted array for each length of runs.

    ``counts`` has lang, run, n and total: how often any run with the same first characters
    occurs, also those left out. What runs left out take of the total goes to shorter runs.
    """

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts.lang.unique())
        runs = np.unique(counts.run.to_numpy(np.uint32))
        table = np.zeros((len(runs), len(self.langs)))
        table[np.searchsorted(runs, counts.run), np.searchsorted(self.langs, counts.lang)] = counts.n
        starts = np.unique(runs >> np.uint32(8))
        totals = np.zeros((len(starts), len(self.langs)))
        totals[np.searchsorted(starts, counts.run.to_numpy(np.uint32) >> np.uint32(8)), np.searchsorted(self.langs, counts.lang)] = counts.total
        # Shorter runs count by how many different characters stand before them.
        levels = [(runs, table)]
        for length in range(ORDER - 1, 0, -1):
            runs, place = np.unique(levels[-1][0] & np.uint32(256**length - 1), return_inverse=True)
            shorter = np.zeros((len(runs), len(self.langs)))
            np.add.at(shorter, place, levels[-1][1] > 0)
            levels.append((runs, shorter))
        self.levels = []
        lower = np.full((1, len(self.langs)), 1 / 256)
        below = None
        for runs, n in reversed(levels):
            before, place = np.unique(runs >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((2, len(before), len(self.langs)))
            np.add.at(total, place, n)
            np.add.at(kinds, place, n > 0)
            missing = totals - total if runs is levels[0][0] else 0
            total = total + missing
            left = np.where(total > 0, (DISCOUNT * kinds + missing) / np.maximum(total, 1), 1.0)
            shorter = lower[np.searchsorted(below, runs & np.uint32(256 ** len(self.levels) - 1))] if below is not None else lower
            lower = np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[place] + left[place] * shorter
            below = runs
            self.levels.append((runs, np.log(lower).astype(np.float32), before, np.log(left).astype(np.float32)))
        self.mean, self.spread = np.zeros((2, len(self.langs)))

    def _cost(self, runs: np.ndarray, length: int) -> np.ndarray:
        """The log-probability of the last character of each run, by language."""
        if not length:
            return np.full((len(runs), len(self.langs)), -np.log(256), np.float32)
        known, value, before, left = self.levels[length - 1]
        place = np.minimum(np.searchsorted(known, runs), len(known) - 1)
        out = value[place]
        new = np.flatnonzero(known[place] != runs)
        if len(new):
            start = runs[new] >> np.uint32(8)
            place = np.minimum(np.searchsorted(before, start), len(before) - 1)
            share = np.where((before[place] == start)[:, None], left[place], np.float32(0))
            out[new] = share + self._cost(runs[new] & np.uint32(256 ** (length - 1) - 1), length - 1)
        return out

    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether it is accepted, for each text."""
        runs, ends = letter_runs(texts)
        sizes = np.diff(ends, prepend=0)
        some = np.flatnonzero(sizes > 0)
        langs, score, accepted = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
        if len(some) and self.langs:
            n = sizes[some]
            cost = -np.add.reduceat(self._cost(runs, ORDER).astype(float), ends[some] - n) / n[:, None]
            best = cost.argmin(1)
            least = cost[np.arange(len(some)), best]
            langs[some] = np.array(self.langs, object)[best]
            score[some] = 1 / np.exp(np.maximum((least[:, None] - cost) * np.minimum(n, 100)[:, None], -700)).sum(1)
            # Labelled text costs this much on average; short texts stray further from it.
            accepted[some] = least <= 1.5 * self.mean[best] + 6 * self.spread[best] / np.sqrt(n)
        return langs.tolist(), score, accepted


def _usual_costs(counts: DataFrame, models: LanguageModels) -> pd.DataFrame:
    """(lang, n, cost, square): for each language the number of all its runs, and the sums of their costs and squared costs."""

    def convert(batches):
        for batch in batches:
            langs, runs, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("lang", "run", "n"))
            if len(runs):
                cost = -models._cost(runs.astype(np.uint32), ORDER)[np.arange(len(runs)), np.searchsorted(models.langs, langs.astype(str))].astype(float)
                sums = pd.DataFrame({"lang": langs, "n": n, "cost": n * cost, "square": n * cost**2}).groupby("lang", as_index=False).sum()
                yield pa.RecordBatch.from_pandas(sums.astype({"n": "int64"}), preserve_index=False)

    sums = counts.mapInArrow(convert, "lang string, n long, cost double, square double")
    return sums.groupBy("lang").agg(*[F.sum(c).alias(c) for c in ("n", "cost", "square")]).orderBy("lang").toPandas()


def train(docs: DataFrame, most_runs: int | None = None) -> LanguageModels:
    """Models of all languages in ``docs`` (text, lang), counted over all its rows.

    Rows with a null text or language are left out. A model holds every run of its language;
    their number depends on the alphabet and levels off as texts are added. With very many
    languages, ``most_runs`` keeps only so many of the most frequent ones of each. How much
    is then left to other runs, and what text usually costs, are still worked out from all.
    Without it, texts that were not learned from may be rejected in a language with many
    characters of which there is little text, as most of their runs are new.
    """
    counts = stored(count_runs(docs), "character-runs")
    totals = counts.groupBy("lang", F.shiftright("run", 8).alias("start")).agg(F.sum("n").alias("total"))
    rows = counts.withColumn("start", F.shiftright("run", 8))
    if most_runs is not None:
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "run"))
        rows = rows.withColumn("rank", rank).where(F.col("rank") <= most_runs)
    models = LanguageModels(rows.join(totals, ["lang", "start"]).select("lang", "run", "n", "total").toPandas())
    if models.langs:
        usual = _usual_costs(counts, models).set_index("lang").reindex(models.langs)
        models.mean = (usual.cost / usual.n).to_numpy()
        models.spread = np.sqrt(np.maximum(usual.square / usual.n - models.mean**2, 0)).to_numpy()
    return models


def identify(docs: DataFrame, models: LanguageModels, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (its columns ``keep``, or all) with lang_pred, score and accepted.

    Texts that are null or hold no letter get the language "und", score 0 and are not
    accepted. Others get a language of the models. Score (0 to 1) is the model's
    probability against the other languages. A text is accepted unless it costs far more
    than the language's own texts do. Existing columns of the names added are replaced.
    """
    added = T.StructType().add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    docs = docs.drop(*added.names)
    kept = docs.select(*[f"`{c}`" for c in (docs.columns if keep is None else keep)]).schema

    def convert(batches):
        for whole in batches:
            for batch, texts in _slices(whole):
                langs, score, accepted = models.judge(texts)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept.names), pa.array(langs, pa.string()), pa.array(score), pa.array(accepted)], kept.names + added.names)

    return docs.mapInArrow(convert, T.StructType(kept.fields + added.fields))


def run_language_id(spark: SparkSession, source: str) -> DataFrame:
    """The language of every text of ``documents``, by models of three quarters of them."""
    docs = read_table(spark, source, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    models = train(docs.where(~held_out))
    return identify(docs.drop("lang"), models, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
