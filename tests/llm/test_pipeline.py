"""The stages that turn raw documents into a training mix."""

import random
from pathlib import Path

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, removed_lines string"


def sentence(seed: int, words: int = 40) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abdeilmnorstu", k=chance.randint(2, 9))) for _ in range(words))


def documents(spark, texts):
    """Rows with columns that have the names of what the stages add."""
    rows = [(i, text, "en", "web", len(text or ""), f"own {i}", "own") for i, text in texts]
    return spark.createDataFrame(rows, COLUMNS).repartition(2)


@pytest.fixture
def source(spark, tmp_path):
    items = [(1, sentence(900)), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def kept(frame):
    assert frame.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    rows = frame.collect()
    assert all(r.score == f"own {r.doc_id}" and r.removed_lines == "own" for r in rows)
    return {r.doc_id: r.text for r in rows}


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_stages_take_an_empty_table(spark, source, name):
    assert dict(pipeline.STAGES)[name](spark, documents(spark, []), source).count() == 0


def test_language_stage_drops_texts_without_letters(spark, source):
    texts = [(i, sentence(i)) for i in range(20)] + [(50, None), (51, ""), (52, "12 34"), (53, "\U0001F600 \U0001F680")]
    assert set(kept(pipeline.known_language(spark, documents(spark, texts), source))) == set(range(20))


def test_line_stage_keeps_the_first_of_repeated_lines(spark, source):
    shared, own = sentence(1), sentence(2)
    texts = [(1, shared), (2, f"{shared}\n{own}"), (3, shared[:20] + "#" + shared[21:]), (4, None), (5, "")]
    assert kept(pipeline.new_lines(spark, documents(spark, texts), source)) == {1: shared, 2: own, 4: None, 5: ""}


def test_near_duplicate_stage_keeps_one_of_each(spark, source):
    text = sentence(3, 200)
    texts = [(1, text), (2, text), (3, text + " more"), (4, sentence(4, 200)), (5, None), (6, "")]
    assert set(kept(pipeline.one_of_each(spark, documents(spark, texts), source))) == {1, 4, 5, 6}


def test_benchmark_stage_drops_documents_with_an_item(spark, source):
    texts = [(1, f"{sentence(5)} {sentence(900)} {sentence(6)}"), (2, sentence(7)), (3, None), (4, "")]
    assert set(kept(pipeline.unseen_benchmarks(spark, documents(spark, texts), source))) == {2, 3, 4}


def test_mix_stage_takes_from_every_source(spark, source):
    assert pipeline.mix(spark, documents(spark, [(i, sentence(i)) for i in range(8)] + [(9, None)]), source).count() > 0


def test_only_the_results_of_stages_stay_stored(spark, source):
    documents(spark, [(i, f"{sentence(i)}\n{sentence(i // 2 + 50)}") for i in range(12)]).write.parquet(f"{source}/documents.parquet")
    folder = Path(spark.conf.get("spark.checkpoint.dir")) / "staychain"
    before = set(folder.glob("*"))
    assert pipeline.run(spark, source).count() > 0
    stored = sorted(path.name.rsplit("-", 1)[0] for path in set(folder.glob("*")) - before)
    assert stored == sorted(f"pipeline-{name}" for name, _ in pipeline.STAGES)
