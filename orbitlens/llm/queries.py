"""The operators with production settings, bound to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlens.llm import collocations, decontamination, language, licenses, overlap, packing, quality, repeats, simhash, token_files, warc
from orbitlens.session import ensure_checkpoint_dir, fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the weakly supervised quality model, per document."""
    ensure_checkpoint_dir(spark)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    measured = docs.select("doc_id", quality.measures(F.col("text")).alias("measures")).checkpoint()
    return quality.judge(measured).select(
        "doc_id", *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "quality")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token-id files and report what each document reads back as."""
    shards = token_files.write_token_files(
        table(spark, folder, "documents"), fresh_dir(spark, "token-files"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(shards).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of the corpus in sequences of 1024 tokens, neighbours in content together."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0).select(
        F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.find_passages(docs, table(spark, folder, "benchmark")).select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    return simhash.group_near_duplicates(table(spark, folder, "documents")).select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of 100 bytes from earlier in the corpus, and what is left."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeats.find_repeats(docs).select(
        "row.doc_id", F.length("text").cast("long").alias("n_bytes"),
        (F.length("text") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    languages = language.learn_languages(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text"), languages).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.reliable")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of the corpus."""
    return collocations.collocations(table(spark, folder, "documents"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return overlap.group_by_overlap(table(spark, folder, "documents")).withColumnRenamed("key", "doc_id").select(
        "doc_id", "n_shingles", "component_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, with the likeness to the closest template."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs).select(
        "doc_id", F.array_distinct("licenses.license").alias("licenses"), F.array_max("licenses.score").alias("score"),
        F.size("licenses").cast("long").alias("n_notices"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as web archives and report each capture as it reads back."""
    files = warc.write_captures(table(spark, folder, "pages"), fresh_dir(spark, "web-archives"))
    notes = F.col("metadata")[0]["fields"]
    return warc.assemble(warc.read_records(files).drop("payload")).select(
        notes["page-id"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), notes["refers-to-page"].cast("long").alias("refers_to"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: documents that the quality model rejects go."""
    return quality.keep_good(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: what is left, as pieces of training sequences with their token ids."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0).withColumnRenamed("key", "doc_id")


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: documents with a benchmark passage go."""
    return decontamination.remove_contaminated(docs, table(spark, folder, "benchmark"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: one document of each group of near duplicates stays."""
    return simhash.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: passages that the corpus holds earlier are cut out of the texts."""
    return repeats.remove_repeats(docs)
