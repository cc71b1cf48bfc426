"""Removal of lines that many documents share, such as menus, notices and disclaimers."""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.common import store, unused


def _keys(text: str | None) -> list[bytes]:
    """A 128-bit hash for each line: ASCII white space stripped, A-Z lower-cased; b"" for a blank line."""
    lines = (text or "").encode().lower().split(b"\n")
    return [xxhash.xxh3_128_digest(line) if line else b"" for line in map(bytes.strip, lines)]


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _line_keys(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: list(set(_keys(text)) - {b""}), na_action=None)


@F.pandas_udf(T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def _without(texts: pd.Series, common: pd.Series) -> pd.DataFrame:
    rows = []
    for text, keys in zip(texts, common):
        lines = (text or "").split("\n")
        kept = lines
        if keys is not None and len(keys):
            gone = set(keys)
            kept = [line for line, key in zip(lines, _keys(text)) if key not in gone]
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_common_lines(docs: DataFrame, min_documents: int = 10, id_col: str = "doc_id", text_col: str = "text",
                      counts: tuple[str, str] | None = ("n_lines", "n_dropped")) -> DataFrame:
    """Drop every line found in at least ``min_documents`` documents, in all of them.

    Lines are compared without the white space around them and without regard to A-Z case;
    blank lines stay. The other lines keep their order. ``counts`` names two columns to add, or to
    replace: the lines before, and those dropped; with None, only the text changes. Every row counts as one document, also
    if rows repeat; a null text is read as empty and comes back empty.

    The texts are shuffled once, to meet their common lines. A line that very many documents share
    is counted where it is read; the common lines are written before they are joined, so that
    the join can split a frequent one.
    """
    keys = docs.select(F.col(id_col).alias("_id"), F.explode(_line_keys(text_col)).alias("_key"))
    common = store(keys.groupBy("_key").count().where(F.col("count") >= min_documents).select("_key"))
    rows = docs.drop(*counts or ())
    owner, shared, clean = (unused(rows, name) for name in ("_id", "_common", "_clean"))
    found = keys.join(common, "_key", "left_semi").groupBy(F.col("_id").alias(owner)).agg(F.collect_set("_key").alias(shared))
    joined = rows.join(found, F.col(id_col).eqNullSafe(F.col(owner)), "left")
    cleaned = joined.withColumn(clean, _without(text_col, shared))
    kept = [F.col(f"{clean}.text").alias(c) if c == text_col else F.col(c) for c in rows.columns]
    added = [F.col(f"{clean}.{field}").alias(name) for field, name in zip(("n_lines", "n_dropped"), counts or ())]
    return cleaned.select(*kept, *added)
