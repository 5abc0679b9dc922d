"""Training-corpus pipeline: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; it works on
all rows that the stage before it kept. ``run`` writes each result as Parquet
in the shared checkpoint folder and reads it back for the next stage.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import credentials, jobs, packing, passages, setjoin, weaklabels
from fleetlens.llm.graph import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold.

    The scorer learns from all labelled documents of the folder, whichever are
    judged here. If they teach it no word, it can't tell texts apart, and all stay.
    """
    scorer = jobs.toxicity_scorer(spark, folder)
    if not len(scorer.keys):
        warnings.warn(f"too few labelled documents in {folder} to learn toxicity from: all documents are kept", stacklevel=2)
        return docs
    return docs.where(weaklabels.text_score(docs, scorer) < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return setjoin.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has."""
    return _recounted(passages.remove_repeats(docs).select(docs.columns))


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with credentials masked in their texts."""
    return _recounted(credentials.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents as pieces of fixed-length training sequences."""
    return packing.pack(docs, jobs.tokenizer_file())


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` of the texts as they now are."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = jobs.table(spark, folder, "documents")
    for name, step in STAGES:
        docs, _ = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
