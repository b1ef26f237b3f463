"""Token files round trip exactly; phrases and periodic runs match a search over all of them."""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staychain.llm import phrases
from staychain.llm.periodic_runs import find_runs, periodic_runs, summarise_runs
from staychain.llm.phrases import frequent_keys, mine_phrases
from staychain.llm.token_files import Encoder, read_token_files, run_token_files, write_token_files

# Made-up texts with odd white space, case, marks and words of several scripts.
TEXTS = ["The cat's mat, the CAT.", None, "", " \t\n", "naïve café  x y", "你好 世界 123", "a" * 5000, "<|endoftext|> it'll do",
         "x ́y 'S \U0001f600", "The cat's mat, the CAT."]
SCHEMA = "doc_id long, text string, lang string, score double, start string"


def docs_of(spark, texts, langs=None):
    rows = [(i, t, (langs or [None] * len(texts))[i], 0.5, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("file, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_files_hold_the_ids_of_every_text_in_order(spark, file, by_word):
    from tokenizers import Tokenizer

    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], file)
    path = tempfile.mkdtemp(prefix="token-files-") + "/files"
    write_token_files(docs_of(spark, TEXTS), path, tokenizer, end_id=1, by_word=by_word)
    read = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, path).collect()}
    encode, start = Tokenizer.from_file(tokenizer).encode, 0
    for i, text in enumerate(TEXTS):
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        assert read.pop(i) == (start, ids)
        start += len(ids)
    assert not read
    assert {r.doc_id for r in read_token_files(spark, path, [2, 7, 99]).collect()} == {2, 7}
    assert read_token_files(spark, path, []).count() == 0


def test_token_files_of_repeated_rows_and_of_none(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = tempfile.mkdtemp(prefix="token-files-")
    twice = docs_of(spark, ["b a", "c"]).withColumn("doc_id", F.lit(None).cast("long"))
    write_token_files(twice.union(twice), f"{folder}/twice", tokenizer)
    assert sorted(r.start for r in read_token_files(spark, f"{folder}/twice").collect()) == [0, 2, 4, 5]
    write_token_files(twice.limit(0), f"{folder}/none", tokenizer)
    assert read_token_files(spark, f"{folder}/none").count() == 0


def test_words_of_letters_are_encoded_as_within_a_text(spark):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    # Made-up words: accents in one and in two characters, letters whose small form has two, other scripts, marks around.
    words = ["Äsch", "ÑÓ,", "ciónñó", "e\u0301te\u0301", "\u0130stanbul", "ΣΊΣΥΦΟΣ", "ǅ", "ﬁn", "ªº", "\u1112\u1161\u11ab", "한글", "Привет!", "漢字", "aʼb", "ß.", "x²", "\u0345a"]
    ids_of, encode = Encoder(tokenizer, None, True), Tokenizer.from_str(tokenizer).encode
    for word in words:
        assert np.frombuffer(ids_of(f"{word} {word}"), "<u4").tolist() == encode(f"{word} {word}", add_special_tokens=False).ids, word


def test_token_files_of_a_table_have_no_gaps(spark, data_dir):
    rows = sorted(run_token_files(spark, f"{data_dir}/sf0.001").collect())
    assert [r.start for r in rows[1:]] == [r.start + r.n_tokens for r in rows[:-1]]


def phrases_by_counting(texts, langs, least, top):
    """The same phrases from counts of all runs of words."""
    total, counts, out = Counter(), defaultdict(Counter), []
    for text, lang in zip(texts, langs):
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        phrases, longer = {p: a for p, a in count.items() if len(p) > 1 and a >= least}, Counter()
        for p, a in phrases.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        longer[p[i:j]] = max(longer[p[i:j]], a)
        scored = []
        for p, a in phrases.items():
            if longer[p] < a:
                score, k = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_phrases_match_counts_of_all_runs_of_words(spark):
    rng = random.Random(3)
    words = ["New", "york", "city", "of", "the", "été", "\U0001f600", "a", "b"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", "\x0c", " "]) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    texts += [None, "", " \t", "...", "new york city"] * 2
    langs = [rng.choice(["en", "en", "fr", None, ""]) for _ in texts]
    for least, top in ((4, 2000), (9, 7)):
        found = mine_phrases(docs_of(spark, texts, langs), least, top=top)
        assert sorted(map(tuple, found.collect())) == phrases_by_counting(texts, langs, least, top)
    assert mine_phrases(docs_of(spark, texts).limit(0), 4).count() == 0


def test_summaries_keep_every_frequent_key(spark):
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 200, 20_000), rng.integers(1_000, 10**9, 60_000)])
    counts = spark.createDataFrame([(int(k), int(n)) for k, n in zip(keys, rng.integers(1, 3, len(keys)))], "key long, n long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        kept = {r.key for r in frequent_keys(counts, 100).collect()}
        crowded = {r.key for r in frequent_keys(counts, 100, 500).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    frequent = {r.key for r in counts.groupBy("key").agg(F.sum("n").alias("n")).where("n >= 100").collect()}
    assert len(frequent) > 100 and frequent <= kept and len(kept) < 5_000
    assert frequent <= crowded and len(crowded) < 20_000


def test_rare_runs_of_words_are_never_stored(spark, monkeypatch):
    sizes, stored = [], phrases.stored
    monkeypatch.setattr(phrases, "stored", lambda df, name: sizes.append((table := stored(df, name)).count()) or table)
    # Made-up texts in which every third word occurs once.
    texts = [" ".join(f"new york w{i}x{j}" for j in range(50)) for i in range(40)]
    found = mine_phrases(docs_of(spark, texts), 100)
    assert [(r.phrase, r.a, r.l, r.r, r.n) for r in found.collect()] == [("new york", 2000, 2000, 2000, 6000)]
    assert max(sizes) < 10


def runs_by_comparing(words, least):
    """Runs found by comparing the words at every distance."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        at = 0
        while at < n - period:
            end = at
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 2 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_comparing_all_words(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        words = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 80))]
        if words and rng.random() < 0.6:
            start = rng.randrange(len(words))
            period = rng.randint(1, max(1, (len(words) - start) // 2))
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(len(words))]
        texts.append(words)
    found = {r.doc_id: r for r in periodic_runs(docs_of(spark, ["\n ".join(w) for w in texts] + [None, " "]), least=5).collect()}
    for i, words in enumerate([*texts, [], []]):
        runs = runs_by_comparing(words, 5)
        assert [tuple(r) for r in found[i].runs] == runs
        repeats = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in repeats)
    assert periodic_runs(docs_of(spark, ["a"]).limit(0)).count() == 0


def test_long_runs_take_little_time_and_memory():
    assert find_runs(np.ones(1_000_000, np.uint64)).tolist() == [[0, 1_000_000, 1]]


def test_summary_names_the_longest_run(spark):
    text = " ".join(["x"] * 12 + ["y"] + ["a", "b"] * 6 + ["z"])
    row, none = summarise_runs(docs_of(spark, [text, "no repeats"])).orderBy("doc_id").collect()
    assert tuple(row)[1:6] == (2, 0, 12, 1, 12000)
    assert tuple(none)[1:6] == (0, None, None, None, None)
