"""Prepare the documents table for training, stage by stage.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is
written as Parquet and read again as the next one's documents.  All but the
last return the columns they got.  Null and empty texts, repeated rows and
further columns are handled as each operator states; an empty table stays
empty.  Rows repeated with their id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import bpe, copies, languages, near_copies, packing, substrings
from tickvault.llm.components import land


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is kept."""
    ids = kept.filter("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "semi")


# A document stays if its likeliest language is at least so likely, by the calibrated score.  Short and mixed
# texts in a learned language score above it; what resembles none of them doesn't.
LEAST_LANGUAGE_SCORE = 0.3


def identified_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in no language: without text, without a letter, or unlike all languages learned."""
    model = languages.fit(docs.filter(~languages.held_out()))
    found = languages.predict(docs, model, lang_name="found_language", score_name="found_score")
    # Without labels to learn from, nothing can be told and all stay.
    known = (F.col("found_language") != languages.UNKNOWN) & (F.col("found_score") >= LEAST_LANGUAGE_SCORE)
    return (found.filter(known) if model.languages else found).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    return _only(docs, copies.mark_copies(docs, copies.older_half(docs)))


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents linked as near copies, keep the one with the smallest id."""
    return _only(docs, near_copies.group_near_copies(docs))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur elsewhere; untouched texts stay as they are."""
    own = [f"document_{i}" for i in range(len(docs.columns))]  # whatever the columns are called
    out = substrings.remove_repeats(docs, carry=docs.columns).toDF("id", "n_words", "n_removed", "kept_text", *own)
    changed = F.col("n_removed") > 0
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    return out.select(*(F.when(changed, new[f.name].cast(f.dataType)).otherwise(F.col(c)).alias(f.name)
                        if f.name in new else F.col(c).alias(f.name) for c, f in zip(own, docs.schema)))


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return packing.pack_documents(docs, bpe.tokenizer_json())


STAGES = [
    ("language", identified_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of ``base_dir``; needs ``spark.checkpoint.dir``."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = land(stage(spark, docs, base_dir), "stage")
    return STAGES[-1][1](spark, docs, base_dir)
