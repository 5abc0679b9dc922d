"""The operators applied to a folder of Parquet tables.

Each function takes ``(spark, folder)`` and returns the operator's result for
the whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import codes, credentials, language, lexical, neighbours, packing, passages, pieces, quality, setjoin, sharding, topk, toxicity, weaklabels
from fleetlens.llm.graph import stage
from fleetlens.llm.vectors import usable

TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Fold of a row, by the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a fifth of the documents is never trained on."""
    docs = table(spark, folder, "documents")
    model = language.train(docs.where(fold("doc_id", 5) != 0))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return language.predict(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences, each piece with a checksum of its ids."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "loss_tokens")


def toxicity_scorer(spark: SparkSession, folder: str) -> weaklabels.LinearScorer:
    """Scorer fitted on the folder's labelled documents, a quarter of which is held out."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(F.col("toxic").isNotNull()).dropDuplicates(["doc_id"])
    learned = table(spark, folder, "documents").where(fold("doc_id", 4) != 2).select("doc_id", "text")
    return toxicity.train(learned.join(labels.where(fold("doc_id", 4) != 2), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, and whether it reaches the threshold of 0.3."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    score = weaklabels.text_score(docs, toxicity_scorer(spark, folder))
    return docs.select("doc_id", score).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document (1 is good) and whether it reaches one half."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", weaklabels.text_score(docs, quality.train(docs))).withColumn("good", (F.col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document: counts per certain kind and all spans."""
    found = credentials.scan(table(spark, folder, "documents"))
    kinds = F.transform("found", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in credentials.BASE]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 percent or more."""
    return setjoin.join_groups(table(spark, folder, "documents"), length=4, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document keeps once passages of earlier documents are cut out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    kept = passages.remove_repeats(docs)
    line = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", (passages.count_words(F.col("text")) + F.col("n_removed")).alias("n_words"), "n_removed",
                       F.sha2(line, 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = usable(table(spark, folder, "embeddings")).where(F.exists("vector", lambda x: x != 0))
    return neighbours.search(vectors, vectors.where("id % 20 = 0"))


def highest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth embedding in 256ths, as whole numbers."""
    whole = usable(table(spark, folder, "embeddings")).withColumn("vector", F.transform("vector", lambda x: F.floor(256 * x).cast("double")))
    return topk.best_scores(whole, whole.where("id % 50 = 0"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of each document into SentencePiece ids."""
    return pieces.encode(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def balanced_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard and slot of each document; all shards hold the sources in the same shares."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding in 16 code bytes, with its error, that of its label, and a checksum of the codebooks."""
    rows = table(spark, folder, "embeddings")
    whole = usable(rows, others=["label"]).withColumn("vector", F.transform("vector", lambda x: F.floor(256 * x)))
    coded, codebooks = codes.compress(whole)
    coded, _ = stage(coded, "codes")
    per_label = coded.groupBy(F.col("label").alias("its_label")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(per_label, F.col("label").eqNullSafe(F.col("its_label")))
            .select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(checksum).alias("codebooks_sha256")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
