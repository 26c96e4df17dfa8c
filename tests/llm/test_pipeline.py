"""The corpus pipeline on small made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from rivulet.llm import secrets

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars int, score double, spans string, "
    "target int, taken int, source_size int, quota int, document string, size int"
)


@pytest.fixture(scope="module")
def corpus():
    """Made-up clean and toxic documents, copies, nulls and a made-up password."""
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("aeioulmnrst"), 6)) for _ in range(900)]
    clean = [" ".join(rng.choice(words, 80)) for _ in range(80)]
    toxic = [" ".join([*rng.choice(words, 40), "idiot", "moron", *rng.choice(words, 30)]) for _ in range(40)]
    texts = clean + toxic + [clean[0], clean[0], None, "", clean[1] + " password=Tr0ub4dor&3 Tr0ub4dor&3x"]
    rows = [(i, t, None, [None, "a", "b"][i % 3], len(t or ""), 0.125, "s", 1, 2, 3, 4, "d", 5) for i, t in enumerate(texts)]
    labels = [(i, 1, int(80 <= i < 120)) for i in range(120)]
    return rows, labels


def test_every_stage_keeps_the_columns_and_takes_effect(spark, corpus, scratch_dir):
    rows, labels = corpus
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch_dir).persist()
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
            assert {(r["score"], r["spans"], r["target"], r["quota"], r["size"]) for r in kept[name]} == {(0.125, "s", 1, 4, 5)}
    clean = {r["doc_id"] for r in kept["toxicity"]}
    assert clean >= set(range(80)) | {120, 121, 122, 123} and len(clean & set(range(80, 120))) <= 4
    unique = {r["doc_id"] for r in kept["near_duplicates"]}
    assert len(unique & {0, 120, 121}) == len(unique & {122, 123}) == 1
    assert kept["packing"]


def test_secrets_go_and_words_around_them_stay(spark, corpus):
    rows = spark.createDataFrame([corpus[0][-1]], SCHEMA)
    found = spark.createDataFrame([(corpus[0][-1][0], "Tr0ub4dor&3", True)], "doc_id bigint, value string, secret boolean")
    assert secrets.redact(rows, found).first()["text"].endswith(" password=[secret] Tr0ub4dor&3x")


def test_empty_tables(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
