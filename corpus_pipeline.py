"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the one before it
kept. Between stages the documents are written to the shared work folder, so a
lost executor never reaches back beyond the current stage. All stages but the last
return the columns of ``docs``; columns that a stage does not know pass unchanged.

``python -m corpus_pipeline DATA_DIR OUTPUT`` runs the pipeline and writes the sequences.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, functions as F

from techpulse.llm.jobs import tokenizer_file
from techpulse.llm.languages import UNKNOWN, language_of, learn_languages
from techpulse.llm.near_duplicates import keep_one_of_each_group
from techpulse.llm.packing import PackingSettings, pack_sequences
from techpulse.llm.personal_data import learn_classifier, masked
from techpulse.llm.quality import ACCEPTED_QUALITY, learn_quality, quality_of
from techpulse.llm.tables import Scratch, corpus_table

#: Least mean probability of a document's language, however many were learned. Short and mixed clean texts reach it.
CLEAR_LANGUAGE = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as bad. Empty texts resemble none and stay."""
    model = learn_quality(docs, corpus_table(spark, data_dir, "labels"))
    return docs.where(quality_of(F.col("text"), model) >= ACCEPTED_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those in which no language stands out. If no document
    names its language there is nothing to learn from, and all stay."""
    model = learn_languages(docs)
    found = language_of(F.col("text"), model)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= CLEAR_LANGUAGE)) if model.languages else docs


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    return keep_one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind; lengths follow."""
    clean = docs.withColumn("text", masked(F.col("text").cast("string"), learn_classifier(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack all documents into sequences of 1024 tokens."""
    return pack_sequences(docs, PackingSettings(tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near duplicates", keep_distinct),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    scratch, docs = Scratch(spark, "corpus_pipeline"), corpus_table(spark, data_dir, "documents")
    before = None
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir))
        if before:
            scratch.drop(before)  # the next stage's documents are written
        before = docs
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus_pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
