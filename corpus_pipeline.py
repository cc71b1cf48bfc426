"""From crawled documents to training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written before the next stage reads
it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import decontaminate, languages, lines, queries, simhash
from headway.llm.common import store_for_now, unused


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document without a language the one that its text is in, and drop those without letters.

    Without any labelled document there is no language to tell, and all texts with letters stay as they are.
    """
    model = languages.fit_languages(docs)
    if not model.languages:
        return docs.where(languages.has_letters("text"))
    found = unused(docs, "_found")
    told = docs.withColumn(found, languages.language_of(model)["lang_pred"]).where(F.col(found) != languages.UNKNOWN)
    return told.withColumn("lang", F.coalesce("lang", found)).drop(found)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share."""
    cleaned = lines.drop_common_lines(docs, min_documents=10, counts=None)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a test item of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a training sequence."""
    return queries.pack_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder; only the last stage's table stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    removals = []
    for _, stage in STAGES:
        docs, remove = store_for_now(stage(spark, docs, data_dir))
        removals.append(remove)
    for remove in removals[:-1]:
        remove()
    return docs
