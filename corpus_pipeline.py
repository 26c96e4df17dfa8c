"""A training corpus from raw documents, in five stages.

Toxic documents go, one of each group of near-duplicates stays, secrets are redacted,
sources are mixed to their target weights, and the rest is packed into sequences. Every
stage is written as Parquet and read again, so that a lost executor costs one stage at
most. Run ``run(spark, folder)`` with the folder that holds the tables ``documents`` and
``labels``. Null and empty texts are kept as documents without words; those and copies are
near-duplicates of each other, so one stays. Further columns go through, whatever their
names, up to the packing. An empty table gives no pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import mixing, packing, secrets, simhash, toxicity
from rivulet.llm.storage import written
from rivulet.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that score below the toxicity threshold."""
    model = toxicity.fit(docs, load(spark, sf_dir, "labels"))
    score, spans = (max(docs.columns, key=len) + suffix for suffix in ("_score", "_spans"))  # names not in use
    return toxicity.tag(docs, model, score, spans).where(F.col(score) < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate component; documents without words are one."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = simhash.near_duplicates(rows, key="_row")
    firsts = found.where(F.col("_row") == F.col("component_id")).select("_row")
    return rows.join(firsts, "_row", "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    return secrets.redact(docs, secrets.scan(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
