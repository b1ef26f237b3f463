"""Operators on texts against brute force and worked cases.

All texts are made up for these tests. ODD holds what real tables hold too: nulls in any
column, empty and very long texts, repeated rows, and columns whose names operators use.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from staychain.llm import language_id
from staychain.llm.components import connected_components
from staychain.llm.decontaminate import WINDOW, Windows, find_leaks, without_leaks
from staychain.llm.edits import banded_edits, edits_in_bands, within_edits
from staychain.llm.jaccard_join import jaccard_components
from staychain.llm.language_id import identify, train
from staychain.llm.license_scan import LICENSES, scan_licenses
from staychain.llm.quality import score_quality
from staychain.llm.quality import train as train_quality
from staychain.llm.source_mix import mix_plan, mixed_texts

SCHEMA = "doc_id long, text string, lang string, source string, signature string, row string, score string"


def text_of(seed: int, words: int, letters: str = "abcdefgh") -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(letters, k=5)) for _ in range(words))


LONG = text_of(9, 30000)
ODD = [(1, None, None, None), (2, "", "en", "a"), (3, "  \n\t ", "en", None), (4, "word", None, "a"), (5, LONG, "en", "b"), (5, LONG, "en", "b"),
       (None, text_of(1, 60), "en", "b"), (7, text_of(1, 60), "en", "c"), (8, "\U0001f600 ééé ###", "fr", "c")]


def table(spark, rows):
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "x", "y", "z") for r in rows], SCHEMA)


def edit_distance(a: str, b: str) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a):
        now = [i + 1]
        for j, y in enumerate(b):
            now.append(min(last[j] + (x != y), last[j + 1] + 1, now[-1] + 1))
        last = now
    return last[-1]


def codes(text: str) -> np.ndarray:
    return np.array([ord(c) for c in text], np.int64)


def test_banded_edits_match_the_full_table():
    chance = random.Random(1)
    for _ in range(600):
        a, b = ("".join(chance.choices("ab", k=chance.randint(0, 9))) for _ in range(2))
        limits = [0, 1, 2, 3, 9, 31, 32, 50]
        found = within_edits([codes(a)] * len(limits), [codes(b)] * len(limits), limits)
        assert found.tolist() == [edit_distance(a, b) <= limit for limit in limits]
        best = min(edit_distance(a, b[i:j]) for i in range(len(b) + 1) for j in range(i, len(b) + 1))
        every = (1 << 30) - 1
        found = banded_edits(codes(a), codes(b), -10, 30, 3, every, every)
        assert found == (best if best <= 3 else None)
        if a and b:
            assert edits_in_bands(codes(a), codes(b), np.arange(len(a)) - 10, 30, np.zeros(1, int), len(a), 3) == min(best, 4)


def test_edits_of_long_lines():
    chance = random.Random(2)
    pairs = []
    for size in (40, 90, 200):
        a = "".join(chance.choices("abcd", k=size))
        b = "".join(chance.choice(["", "x", c + "y"]) if chance.random() < 0.3 else c for c in a)
        pairs += [(a, b, limit) for limit in range(max(0, edit_distance(a, b) - 2), edit_distance(a, b) + 3)]
    found = within_edits([codes(a) for a, _, _ in pairs], [codes(b) for _, b, _ in pairs], [limit for _, _, limit in pairs])
    assert found.tolist() == [edit_distance(a, b) <= limit for a, b, limit in pairs]


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 8), (8, 7), (5, 5), (None, 1)] + [(i, i + 1) for i in range(100, 130)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7} | {i: 100 for i in range(100, 131)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def similar_groups(rows, width, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = [(i, shingles(t)) for i, t in rows]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted((i, len(s), min(sets[k][0] for k in range(len(sets)) if group[k] == group[n])) for n, (i, s) in enumerate(sets))


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_texts_match_brute_force(spark, width, percent):
    chance, rows = random.Random(3), []
    for base in range(8):
        words = text_of(base, chance.choice([4, 9, 25, 80, 300])).split()
        for _ in range(6):
            changed = list(words)
            for _ in range(chance.randint(0, 3)):
                changed[chance.randrange(len(changed))] = chance.choice(["other", "Words", "here"])
            rows.append((len(rows), " ".join(changed)))
    got = jaccard_components(table(spark, rows), width, percent)
    assert sorted(tuple(r) for r in got.collect()) == similar_groups(rows, width, percent)


def test_similar_texts_of_odd_rows(spark):
    got = Counter(tuple(r) for r in jaccard_components(table(spark, ODD)).collect())
    assert got[1, 0, 1] == got[2, 0, 2] == got[3, 0, 3] == got[4, 1, 4] == 1
    assert got[None, 56, 7] == got[7, 56, 7] == 1 and sum(n for (i, _, c), n in got.items() if i == 5 == c) == 2
    assert jaccard_components(table(spark, [])).count() == 0


def test_benchmark_passages_are_found_with_small_changes(spark):
    item = text_of(5, 40)
    changed = item[:50] + "zz" + item[52:120] + "-" + item[121:]
    rows = [(1, text_of(6, 50)), (2, text_of(7, 30) + " " + item.upper() + " " + text_of(8, 5)), (3, changed.replace(" ", ", ")), (4, item[:60]), *ODD[:4]]
    benchmark = spark.createDataFrame([(1, item, "x"), (2, None, "x"), (None, "y", "x"), (3, "too short", "x")], "item_id long, text string, doc_id string")
    got = {r.doc_id: r for r in find_leaks(table(spark, rows), benchmark).collect()}
    assert set(got) == {2, 3} and (got[2].item_id, got[2].edits) == (1, 0)
    assert abs(got[2].start - len(text_of(7, 30)) - 1) <= 12
    assert without_leaks(table(spark, rows), benchmark).count() == len(rows) - 2
    assert find_leaks(table(spark, rows), benchmark.limit(0)).count() == 0


def test_every_excerpt_as_long_as_a_window_is_found():
    item, around = text_of(5, 40), text_of(6, 20, "stuvwxyz")
    windows = Windows([(1, text_of(7, 40)), (2, item), (3, text_of(8, 8))])
    for start in range(len(item) - WINDOW + 1):
        excerpt = item[start : start + WINDOW]
        assert [leak[0] for leak in windows.search(f"{around} {excerpt} {around}")] == [2]
        assert [leak[0] for leak in windows.search(f"{around} {excerpt[:30]}qq{excerpt[31:]} {around}")] == [2]


def test_mix_meets_targets_and_repeats_no_row_more_than_twice(spark):
    sizes = [(i, i, source, size) for i, (source, size) in enumerate([("a", 5000), ("a", 0), ("b", 300), ("b", 40), (None, 9000), ("c", 7), ("c", 7)])]
    plan = mix_plan(spark.createDataFrame(sizes, "row long, doc_id long, source string, size long"), [3, 1, 2], block=64).toPandas()
    # Half as much again as 14354 words; "b" and "c" reach twice their size, the rest is shared 3 to 3.
    total = 1.5 * 14354
    targets = {"b": 680, "c": 28, "a": 10000, None: total - 10708}
    taken = plan.groupby("source", dropna=False)[["words"]].sum()["words"]
    for source, target in targets.items():
        assert abs(taken[taken.index.isna() if source is None else source].sum() - target) <= 1
    assert (plan.groupby("row")["words"].sum() <= 2 * plan.groupby("row")["size"].first()).all()
    early = plan[plan.slot < plan.slot.max() / 4].groupby("source", dropna=False)["words"].sum()
    assert abs(early["a"] / early.sum() - 10000 / total) < 0.1


def test_mixed_texts_add_up(spark):
    docs = table(spark, [*ODD, (10, "one  two\nthree ", "en", "d")])
    got = mixed_texts(docs, [1]).where("doc_id = 10").orderBy("slot", "first_word").collect()
    assert got and all(r.text.strip() in "one  two\nthree one  two" for r in got)
    assert mixed_texts(docs.limit(0), [1]).count() == 0


def test_languages_of_held_out_texts(spark):
    rows = [(i, text_of(i, 60, "abcdefgh" if i % 2 else "hijklmno"), "x" if i % 2 else "y") for i in range(60)]
    models = train(table(spark, rows[:40]))
    got = identify(table(spark, [*rows[40:], (98, "123 ..."), (99, None), (100, "яблоко дерево " * 30)]), models)
    found = {r.doc_id: r for r in got.collect()}
    assert all(found[i].lang_pred == lang and found[i].accepted for i, _, lang in rows[40:])
    assert [(found[i].lang_pred, found[i].score, found[i].accepted) for i in (98, 99)] == [("und", 0.0, False)] * 2
    assert not found[100].accepted
    assert identify(table(spark, ODD), train(table(spark, []).limit(0))).where("lang_pred <> 'und'").count() == 0


def test_texts_with_rare_runs_are_accepted_however_large_the_corpus(spark, monkeypatch):
    chance = random.Random(8)
    # Made-up text with many different characters, of which some are far more frequent.
    letters, weights = [chr(0x4E00 + i) for i in range(200)], [1 / (i + 1) for i in range(200)]
    texts = ["".join(chance.choices(letters, weights, k=400)) for _ in range(200)]
    counts = language_id.count_runs(table(spark, [(i, t, "zh", "a") for i, t in enumerate(texts[:150])])).toPandas()
    for times in (1, 1000):
        larger = spark.createDataFrame(counts.assign(n=counts.n * times))
        monkeypatch.setattr(language_id, "count_runs", lambda docs: larger)
        accepted = train(table(spark, ODD), most_runs=300).judge(texts[150:])[2]
        assert accepted.mean() > 0.95


def test_quality_of_held_out_texts(spark):
    rows = [(i, text_of(i, 80) if i % 2 else text_of(i, 80).upper().replace(" ", "!! ")) for i in range(120)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(None, 1), (81, None)], "doc_id long, quality int")
    machine = train_quality(table(spark, rows), labels)
    got = {r.doc_id: r.score for r in score_quality(table(spark, rows[80:]), machine).collect()}
    assert all((got[i] >= 0.5) == (i % 2 == 1) for i in range(80, 120))
    assert all(0 <= r.score <= 1 for r in score_quality(table(spark, ODD), machine).collect())
    assert {r.score for r in score_quality(table(spark, ODD), train_quality(table(spark, ODD), labels.limit(0))).collect()} == {0.5}


def test_licences(spark):
    mit = next(text for name, text in LICENSES if name == "MIT" and len(text) > 100)
    rows = [(1, f"{text_of(1, 9)}\nReleased under the MIT license\n"), (2, mit.replace("Software", "Program", 1)), (3, text_of(2, 50)), (4, "the license of the public"), *ODD]
    got = {(r.doc_id, r.license, r.part) for r in scan_licenses(table(spark, rows)).collect()}
    assert got == {(1, "MIT", "line"), (2, "MIT", "line")}


def test_passages_meet_licences_without_a_shuffle(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = scan_licenses(table(spark, [(1, "Licensed under the MIT License.")]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_licences_of_several_paragraphs_inside_a_text(spark):
    mit = next(text for name, text in LICENSES if name == "MIT" and len(text) > 100)
    paragraphs = mit.replace("conditions: The", "conditions:\n\nThe").replace("Software. THE", "Software.\n\nTHE")
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    rows = [(1, f"{text_of(1, 300)}\n\n{paragraphs}\n\n{text_of(2, 300)}"), (2, gpl), *ODD]
    got = {(r.doc_id, r.license) for r in scan_licenses(table(spark, rows)).collect()}
    assert got == {(1, "MIT"), (2, "GPL-2.0-or-later")}


def test_related_licences_get_their_own_names(spark):
    notice = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
              "the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
    notices = {
        "GPL-2.0-or-later": notice.format("program", ";", "", ";", "2"),
        "GPL-3.0-or-later": notice.format("program", ":", "", ",", "3"),
        "LGPL-2.1-or-later": notice.format("library", ";", "Lesser ", ";", "2.1"),
        "AGPL-3.0-or-later": notice.format("program", ":", "Affero ", ",", "3"),
        "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
        "MIT": "Licensed under the MIT license.",
        "Apache-2.0": "// SPDX-License-Identifier: Apache-2.0",
    }
    docs = spark.createDataFrame(list(enumerate(notices.values())), "doc_id long, text string")
    found = {r.doc_id: r.license for r in scan_licenses(docs).collect()}
    assert [found.get(i) for i in range(len(notices))] == list(notices)


def test_only_letters_tell_a_language(spark):
    docs = spark.createDataFrame([(1, "\U0001F600 \U0001F680!"), (2, "12 + 3"), (3, None), (4, "\U00010400\U00010401 abc")], "doc_id long, text string")
    models = train(spark.createDataFrame([("abc abd abe", "en"), ("xyz xzy yyz", "es")], "text string, lang string"))
    got = {r.doc_id: r.lang_pred for r in identify(docs, models).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en"}
