"""The stages of the corpus pipeline on small built tables."""

import os

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, None, None) for i, t in enumerate(texts)], SCHEMA)


def test_texts_stay_when_no_document_names_its_language(spark):
    texts = ["plain words", "漢字", "é", "12 _ 3!", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.identified(spark, docs, "").collect()} == {0, 1, 2}


LONG = " ".join(f"word{i} of a text" for i in range(30))
ITEM = "Which of the seven rivers crosses the old northern capital before it reaches the sea"


@pytest.mark.parametrize(("stage", "texts", "kept"), [
    (corpus_pipeline.distinct, [None, "", " ", "a b", "a  b", "A b", LONG, LONG], {0, 2, 3, 5, 6}),
    (corpus_pipeline.dissimilar, [None, "", "a b", "a b", "c", LONG, LONG + " end"], {0, 1, 2, 4, 5}),
    (corpus_pipeline.clean, [None, "", "a b", f"{LONG} {ITEM}", LONG, ITEM], {0, 1, 2, 4}),
])
def test_stages_keep_clean_documents_whole(spark, tmp_path, stage, texts, kept):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, texts)
    out = stage(spark, docs, str(tmp_path))
    assert out.columns == docs.columns and {r["doc_id"]: r["text"] for r in out.collect()} == {i: texts[i] for i in kept}
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_the_whole_run_packs_what_is_left(spark, tmp_path):
    words = "the quick brown fox jumps over a lazy dog while seven old ships sail far away".split()
    texts = [" ".join(words[(i * k) % len(words)] for k in range(1, 40)) for i in range(1, 12)]
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate([*texts, texts[0], f"{texts[1]} {ITEM}"])] + [(50, None, None, None, None), (51, "", "en", "s", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {r["doc_id"] for r in out}
    assert 0 in left and not left & {11, 12, 50, 51} and os.environ["TOKENIZER_DIR"]
    assert {r["sequence_id"] for r in out} == set(range(len({r["sequence_id"] for r in out})))
