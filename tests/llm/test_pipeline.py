"""Every stage of the corpus pipeline on planted documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.frames import documents, words

CLEAN, NULL, EMPTY, COPY, NEAR, PASTED, LEAK, BAD = range(100, 108)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables made up for the test: good prose, symbol-ridden bad texts, and one document of each kind."""
    rng, root = random.Random(11), str(tmp_path_factory.mktemp("corpus"))

    def prose(n):
        return ". ".join(words(rng, 12).capitalize() for _ in range(n)) + "."

    def junk():
        return " ".join(rng.choice(["$$$", "buy", "now", "###", "click", "win"]) for _ in range(120))

    texts = [prose(10) if i % 2 else junk() for i in range(100)]
    passage, item = prose(6), prose(3)
    base = prose(20)
    texts[1], texts[3] = base, f"{prose(8)}\n{passage}\n{prose(8)}"
    near = base.split()
    near[100] = "changed"
    texts += [prose(12), None, "", base, " ".join(near), f"{prose(9)}\n{passage}\n{prose(9)}", f"{prose(9)}\n{item}\n{prose(9)}", junk()]
    docs = documents(spark, texts)
    docs.write.parquet(f"{root}/documents.parquet")
    docs.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, docs, texts, passage


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_quality_keeps_prose_and_drops_junk(spark, corpus):
    root, docs, _, _ = corpus
    kept = corpus_pipeline.keep_quality(spark, docs, root)
    assert kept.columns == docs.columns
    assert ids(kept) - {NULL, EMPTY} == {*range(1, 100, 2), CLEAN, COPY, NEAR, PASTED, LEAK}


def test_one_document_of_each_group_of_copies_stays(spark, corpus):
    root, docs, _, _ = corpus
    good = docs.where("doc_id % 2 = 1 OR doc_id >= 100").where(F.col("doc_id") != BAD)
    kept = corpus_pipeline.drop_near_copies(spark, good, root)
    assert kept.columns == docs.columns and ids(good) - ids(kept) == {COPY, NEAR}


def test_only_the_passage_that_an_earlier_document_has_is_cut(spark, corpus):
    root, docs, texts, passage = corpus
    rows = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(
        spark, docs.where(F.col("doc_id").isin(3, CLEAN, NULL, EMPTY, PASTED, LEAK)), root).collect()}
    assert passage not in rows[PASTED] and rows[PASTED].split() == texts[PASTED].replace(passage, "").split()
    assert all(rows[i] == texts[i] for i in (3, CLEAN, NULL, EMPTY, LEAK))


def test_only_the_document_with_the_benchmark_item_goes(spark, corpus):
    root, docs, _, _ = corpus
    assert ids(docs) - ids(corpus_pipeline.decontaminate(spark, docs, root)) == {LEAK}


def test_all_stages_together(spark, corpus):
    root, _, texts, _ = corpus
    done = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(done) - {NULL, EMPTY} == {*range(1, 100, 2), CLEAN, PASTED}
    assert all(r.lossless for r in done.values()) and 0 < done[PASTED].n_tokens < 2 * len(texts[PASTED])
