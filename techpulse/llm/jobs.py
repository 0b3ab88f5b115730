"""Corpus jobs of the form ``job(spark, data_dir) -> DataFrame``.

Each applies one operator of this package to its whole table and returns a
compact digest of the result: counts, positions and checksums. Tokenizer files
are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from techpulse.llm import merkle
from techpulse.llm.filter_audit import audit, document_posting_lists
from techpulse.llm.fingerprints import compare_with_next
from techpulse.llm.languages import language_of, learn_languages
from techpulse.llm.near_duplicates import NearDuplicateSettings, near_duplicate_groups
from techpulse.llm.neighbours import nearest_neighbours
from techpulse.llm.packing import PackingSettings, pack_sequences
from techpulse.llm.personal_data import find_personal_data
from techpulse.llm.quality import ACCEPTED_QUALITY, learn_quality, quality_of
from techpulse.llm.tables import Scratch, corpus_table
from techpulse.llm.token_files import TokenFileSettings, read_documents, write_token_files
from techpulse.llm.url_rules import judge_urls
from techpulse.llm.warc import read_archives, write_archives
from techpulse.llm.word_bpe import encode_and_decode


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token of every document lies in training sequences of 1024 tokens."""
    pieces = pack_sequences(corpus_table(spark, data_dir, "documents"), PackingSettings(tokenizer_file("byte_bpe_50k.json")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of every document's ids and of the text they decode to."""
    coded = encode_and_decode(corpus_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out() -> Column:
    """Marks the quarter of documents, by the checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that learned from three quarters of them."""
    docs = corpus_table(spark, data_dir, "documents")
    found = language_of(F.col("text"), learn_languages(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, by a model that learned from three quarters of the labels."""
    docs, labels = (corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    score = quality_of(F.col("text"), learn_quality(docs, labels.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED_QUALITY).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and list the records."""
    archives = write_archives(corpus_table(spark, data_dir, "pages"), Scratch(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


#: Host, path and verdict of the rules that ``judged_urls`` applies.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides on every page's URL, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(corpus_table(spark, data_dir, "pages"), rules)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are."""
    compared = compare_with_next(corpus_table(spark, data_dir, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"),
                                 NearDuplicateSettings(shingle_words=3, percent=85)).drop("text_hash")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind, and where it stands."""
    found = find_personal_data(corpus_table(spark, data_dir, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("rule_spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    counts = map(count, ("email", "ip", "card", "phone"))
    return found.select("doc_id", *counts, F.sha2(listed("rule_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    lists = document_posting_lists(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
    return audit(lists, "ABCDE", ["good", "toxic"])


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle proof for every document, tried on the document itself or, for every fifth, on an altered text."""
    docs = corpus_table(spark, data_dir, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = merkle.record_digest(*fields, F.translate("text", upper, upper.lower()))
    tried = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, altered).alias("tried")
    proved = merkle.manifest(docs, "source", "doc_id", merkle.record_digest(*fields, F.col("text")), F.col("doc_id"), tried)
    folded = merkle.folded(F.coalesce("record.tried", "leaf"), F.col("proof"))
    return proved.select("record.doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to binary files, and look each document up in them."""
    docs = corpus_table(spark, data_dir, "documents")
    files = write_token_files(docs, TokenFileSettings(tokenizer_file("byte_bpe_50k.json")))
    return read_documents(files, docs).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
