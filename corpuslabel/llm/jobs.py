"""The corpus operators applied to a folder of tables.

Every job takes a session and the folder and returns its full result. Tokenizer files are
looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslabel.llm.bpe import decode_column, encode_column
from corpuslabel.llm.language import language_column, learn_languages
from corpuslabel.llm.manifest import fold, leaf_digest, siblings_digest, witnesses
from corpuslabel.llm.negatives import hard_negatives
from corpuslabel.llm.packing import pack_by_length, token_lengths
from corpuslabel.llm.personal_data import personal_data
from corpuslabel.llm.quality import quality_verdicts
from corpuslabel.llm.sharding import shard_documents
from corpuslabel.llm.simhash import near_duplicates
from corpuslabel.llm.token_files import read_token_files, tokenizer_encoder, write_token_files
from corpuslabel.llm.url_filters import judge_urls
from corpuslabel.llm.vectors import near_duplicate_vectors
from corpuslabel.session import fresh_dir
from corpuslabel.sources.tables import read_table

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of what they decode to."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    ids = docs.select("doc_id", encode_column(F.col("text"), path).alias("ids"))
    return (ids.withColumn("decoded", decode_column(F.col("ids"), path))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path with the rule that decides on it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in padded training batches."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return pack_by_length(docs.select("doc_id", token_lengths("text", tokenizer_file("byte_bpe_50k.tiktoken")).alias("tokens")), "tokens")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot in 24 shards of near-equal size."""
    placed = shard_documents(read_table(spark, folder, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by a model that has not seen one document in five."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    found = docs.withColumn("found", language_column("text", learn_languages(docs.where(~held_out))))
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    judged = quality_verdicts(docs, read_table(spark, folder, "labels"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
    return judged.select("doc_id", *(f"verdict.{x}" for x in fields))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to files and return where each document's lie, with their checksum."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_encoder(tokenizer_file("byte_bpe_50k.json")))
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of other labels that score closely below the best ones of an anchor's own label.

    Every hundredth row is an anchor. Every seventh has the next label, as a mislabelled row would."""
    number, label = F.col("vec_id"), F.col("label")
    rows = read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"])
    return hard_negatives(rows.withColumn("label", F.when(number % 7 == 0, (label + 1) % 10).otherwise(label)), number % 100 == 0)


def document_witnesses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and witness in the manifest of the table, and whether a copy of it
    still leads to the root. One copy in three has its capitals lower-cased."""
    docs = read_table(spark, folder, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    fields = [F.col(c) for c in docs.columns]
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 0
    copy = F.when(changed, leaf_digest(*fields[:-1], lower)).otherwise(leaf_digest(*fields))
    proven = witnesses(docs, "doc_id", "lang", leaf_digest(*fields), copy.alias("copy")).withColumn("folded_root", fold("copy", "steps"))
    return proven.select("doc_id", "leaf", "subroot", "root", siblings_digest("steps").alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a checksum of the spans of the basic kinds, and all spans."""
    found = read_table(spark, folder, "documents", ["doc_id", "text"]).select("doc_id", personal_data("text").alias("found"))
    return found.select("doc_id", "found.n_email", "found.n_ip", "found.n_card", "found.n_phone",
                        F.sha2("found.base", 256).alias("base_sha256"), "found.spans", "found.n_url", "found.n_account")
