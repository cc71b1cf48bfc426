"""Every operator applied to the whole tables of a data folder, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import (decontaminate, fertility, filter_audit, languages, licenses, lines, packing, passages, ranking, shards,
                         simhash, suffixes)
from headway.llm.common import store

N_SHARDS = 16


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 equal shards by their id, and where each would go with one shard more."""
    text = F.coalesce("text", F.lit(""))
    records = _documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    return shards.shard_records(records, "doc_id", [1.0] * N_SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def drop_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document because ten or more documents have them, and a digest of what stays."""
    cleaned = lines.drop_common_lines(_documents(spark, data_dir).select("doc_id", "text"), min_documents=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def cut_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document because 400 bytes around them occur elsewhere, and a digest of what stays."""
    return suffixes.cut_repeats(_documents(spark, data_dir), window=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of each document over three-word shingles, and the group linked by at most three differing bits."""
    found = simhash.near_duplicates(_documents(spark, data_dir), shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or is put under."""
    return licenses.scan_licenses(_documents(spark, data_dir))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenized documents packed into as few sequences of 1024 tokens as possible: the place of every piece."""
    return pack_texts(_documents(spark, data_dir))


def pack_texts(docs: DataFrame) -> DataFrame:
    """The packing plan of ``doc_id, text``, with a checksum of each piece's token ids."""
    pieces = packing.token_pieces(docs, _tokenizer("byte_bpe_50k.tiktoken"), capacity=1024, end_id=2)
    plan = store(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packing.pack(plan, ["doc_id", "piece"], capacity=1024)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, from a model that learned on two thirds of the labelled documents."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = languages.fit_languages(docs.where(~held_out))
    return languages.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and tokenizer-fit measures of each document, and whether they keep it."""
    return fertility.apply_quality_rules(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.tiktoken"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items that occur in documents, one row for each pair."""
    return decontaminate.find_benchmark_items(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that suit each test item best by its words."""
    return ranking.rank_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), k=10)


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove in each language, in every order that they can be applied in."""
    judged = filter_audit.judge_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return filter_audit.audit_filters(judged, "ABCDE")


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because 35 words around them occur elsewhere, and a digest of what stays."""
    return passages.drop_repeats(_documents(spark, data_dir), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
