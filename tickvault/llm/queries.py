"""Corpus jobs over the landed tables of one folder: each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import (
    benchmarks, bpe, copies, languages, lexical, near_copies, packing, scoring, spelling, substrings, vectors,
)
from tickvault.llm import sharding as sharding_tree


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document once passages of 35 words that repeat are gone."""
    out = substrings.remove_repeats(_table(spark, base_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    out = bpe.encode_decode(_table(spark, base_dir, "documents"), bpe.tokenizer_json())
    return out.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def sequence_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), bpe.tokenizer_json())


def exact_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of each document; the older half of the ids is the indexed history."""
    docs = _table(spark, base_dir, "documents")
    return copies.mark_copies(docs, copies.older_half(docs))


def sharding(spark: SparkSession, base_dir: str, n_shards: int = 8) -> DataFrame:
    """The shard and slot of each document, and its shard if there were one more."""
    out = sharding_tree.assign_shards(_table(spark, base_dir, "documents"), sharding_tree.shard_tree(n_shards),
                                      sharding_tree.shard_tree(n_shards + 1))
    return out.withColumn("law", F.lit("key"))


def vector_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by inner product."""
    return vectors.top_k(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that aren't held out."""
    docs = _table(spark, base_dir, "documents")
    held_out = languages.held_out()
    model = languages.fit(docs.filter(~held_out))
    return languages.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of each document; a tenth by the checksum of the id is held out of training."""
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return scoring.score_texts(_table(spark, base_dir, "documents"), training)


def near_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The component of near copies of each document, and whether it is the one that stays."""
    return near_copies.group_near_copies(_table(spark, base_dir, "documents"))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequent words with the more frequent word that each is a variant of; one word in 97 loses a letter first."""
    return spelling.group_variants(_table(spark, base_dir, "documents"), one_in=97)


def ranked_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document are in benchmark passages, and in those of which items."""
    out = benchmarks.find_benchmark_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return out.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
