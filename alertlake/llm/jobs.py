"""The corpus operators applied to the tables under one root folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.llm import (byte_pairs, centroids, chat, lexical, licenses, mixing, packing, quality,
                           radix_dedup, ring, simhash, vptree, wavelet)
from alertlake.session import fresh_path
from alertlake.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
RANKS = "byte_bpe_50k.tiktoken"
KEEP_SCORE = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """One document in five is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Discriminant | quality.Constant:
    """A quality classifier fitted on all labelled documents that aren't held out.

    Texts become statistics where they are read; only those travel to the labels.
    """
    marked = labels.select("doc_id", F.col("quality").alias("label"))
    learned = docs.where(~held_out()).select(
        "doc_id", quality.text_statistics("text").alias("statistics"))
    return quality.fit(learned.join(marked, "doc_id"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality."""
    docs = _table(spark, root, "documents")
    model = quality_model(docs, _table(spark, root, "labels"))
    return docs.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        quality.quality_score("text", model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training examples, read them back and digest each
    conversation's turns and learned text."""
    examples = chat.expand_replies(conversations)
    learned = chat.learned_text(F.col("text"), F.col("learn_from"), F.col("learn_to"))
    read = examples.select(
        "conv_id", F.struct("example", learned.alias("text")).alias("learned"),
        F.when(F.col("last"), F.col("text")).alias("whole"), F.length("text").alias("chars"))
    by_conversation = read.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("learned")).alias("learned"),
        F.max("whole").alias("whole"), F.sum("chars").alias("formatted_chars"))
    back = by_conversation.select(
        "conv_id", "formatted_chars", chat.read_turns(F.col("whole")).alias("turns"),
        F.array_join(F.col("learned.text"), "").alias("learned"))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Put all documents into 24 shards whose row counts differ by one at most."""
    placed = ring.assign_shards(_table(spark, root, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all other vectors for every twentieth embedding."""
    return vptree.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The order in which training reads all documents, small sources more than once."""
    docs = _table(spark, root, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs).select(
        "row.doc_id", "mix.source", "mix.position", "mix.block", "mix.pass")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.withColumn("fingerprint", digits)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as searchable files and read them back."""
    path = fresh_path(spark, "token-shards")
    wavelet.write_token_shards(_table(spark, root, "documents"), path, tokenizer_path(), end_id=2)
    return wavelet.read_token_shards(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Label every document with the licenses that its text states."""
    found = licenses.find_licenses(_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").cast("bigint").alias("first_word"),
        F.array_max("places").cast("bigint").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of up to 2048 tokens."""
    return pack_with_digests(_table(spark, root, "documents"))


def pack_with_digests(docs: DataFrame) -> DataFrame:
    packed = packing.pack_documents(docs, tokenizer_path(), end_id=1)
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier",
        "step_group")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Mark the documents whose text another document repeats."""
    return radix_dedup.mark_duplicates(_table(spark, root, "documents"))


def byte_pair_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with byte-level BPE, and digest its ids and what they decode to."""
    coded = byte_pairs.encode_texts(_table(spark, root, "documents"), tokenizer_path(RANKS), decode=True)
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = lexical.build_index(_table(spark, root, "documents"), fresh_path(spark, "lexical-index"))
    return lexical.search(index, _table(spark, root, "benchmark"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Put every embedding into one of 16 clusters, with the spread of its cluster and of all."""
    near, centres = centroids.cluster_vectors(
        _table(spark, root, "embeddings"), k=16, rounds=3, scale=64, width=64)
    spread = {r[0]: r[1] for r in near.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centres]
    clusters = spark.createDataFrame(
        [(c, total, sum(spread.values()), digests[c]) for c, total in spread.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return near.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
