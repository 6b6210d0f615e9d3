"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes the documents its predecessor kept and applies one operator of
``probeflow.llm``; all but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.language import UNKNOWN, fit_languages, identify_languages
from probeflow.llm.mixing import mixed_documents
from probeflow.llm.near_duplicates import drop_near_duplicates
from probeflow.llm.packing import TOKENIZER_FILE, pack_best_fit, tokenized_pieces
from probeflow.llm.repeated_text import without_repeated_text
from probeflow.sources.shared import stage_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: those without a letter, null texts among them.

    A document goes with all rows of its ``doc_id``; rows without one stay.
    A low score alone is no reason to drop one; texts that repeat a single word have it too.
    """
    model = fit_languages(docs)
    if model is None:  # no document tells its language, so there is none to learn
        return docs.where("text rlike '\\\\p{L}'")
    found = identify_languages(docs, model)
    # texts labelled as of unknown language can teach that label, but with a score
    rejected = found.where((F.col("lang_pred") == UNKNOWN) & (F.col("score") == 0)).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select([F.col(f"`{name}`") for name in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Blank texts are nobody's duplicates; rows without a ``doc_id`` stay.
    """
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut text that occurs earlier in the corpus; documents with nothing else, or no text at all, go.

    Rows without a ``doc_id`` keep their whole text.
    """
    cut = without_repeated_text(docs).where("text rlike '[^\\\\s]'")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source as often as its target weight asks for.

    Documents without a source form one of their own; rows without a ``doc_id`` go.
    """
    return mixed_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and their places in the training sequences.

    A document that the mix took several times is packed as often.
    """
    return pack_best_fit(tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
