"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline
from canvass.llm.segments import tokenizer_file
from tokenizers import Tokenizer


def test_classifier_learns_from_dropped_documents(spark, tmp_path):
    def text(i):
        words = [f"w{(i * 31 + j * 17) % 211}" for j in range(30)]
        return " ".join(words + ["###", "!!!"] * 4 * (i % 3 == 0))  # made-up marks of poor documents
    docs = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(300)],
                                   "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    left = docs.where("doc_id >= 300 or doc_id % 3 != 0")  # no labelled poor one is left
    kept = {r.doc_id for r in corpus_pipeline.quality_classifier(spark, left, str(tmp_path)).collect()}
    assert kept == {i for i in range(400) if i % 3}


def test_result_holds_the_token_ids(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Some words."), (2, None)], "doc_id long, text string")
    got = corpus_pipeline.packed_sequences(spark, docs, str(tmp_path))
    assert got.schema["ids"].dataType.simpleString() == "array<int>"
    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert {r.doc_id: r.ids for r in got.collect()} == {
        1: [*whole.encode("Some words.", add_special_tokens=False).ids, 0], 2: [0]}
