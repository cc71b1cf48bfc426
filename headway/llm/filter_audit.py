"""How filters interact: what each removes, repeats and loses at any place in any order of filters.

Documents are counted once, by the part that they belong to and the filters that they fail. All orders
are then read off each part's counts: a table with one axis for each filter, which a contraction sums
over the documents that pass it, fail it, or do either.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.common import store

#: Rows of this table choose the documents that pass a filter, fail it, or do either.
PASS, FAIL, EITHER = 0, 1, 2
CHOICES = np.array([[1, 0], [0, 1], [1, 1]])

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def contract(table: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Sums of ``table`` (measures, then an axis of pass and fail for each filter) for each row of ``chosen``.

    ``chosen`` holds PASS, FAIL or EITHER for each filter. Returns one row of measures for each of its rows.
    """
    axes = ascii_lowercase[:chosen.shape[1]]
    terms = ",".join([f"Z{axes}", *[f"Y{axis}" for axis in axes]])
    return np.einsum(f"{terms}->YZ", table, *[CHOICES[choice] for choice in chosen.T])


def audit_part(table: np.ndarray, names: Sequence[str]) -> pd.DataFrame:
    """Every order and step of one part, from its counts of all, good and toxic documents."""
    k = len(names)
    orders = np.array(list(permutations(range(k))))
    steps = np.tile(np.arange(k), len(orders))
    own = orders.ravel()
    # For each order and step: the place of each filter in the order, beside the step's own place.
    place = np.repeat(np.argsort(orders, axis=1), k, axis=0)
    before = np.where(place < steps[:, None], PASS, EITHER)
    is_own = np.arange(k) == own[:, None]
    kept = contract(table, np.where(is_own, PASS, before))[:, 0]
    removed = contract(table, np.where(is_own, FAIL, before))
    fails = contract(table, np.where(np.eye(k, dtype=bool), FAIL, EITHER))[:, 0]
    alone = contract(table, np.where(np.eye(k, dtype=bool), FAIL, PASS))[:, 0]
    total = np.zeros(k, np.int64)
    np.add.at(total, own, removed[:, 0])
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(names[i] for i in order) for order in orders], k), "step": steps + 1,
        "kept": kept, "removed": removed[:, 0], "redundant": fails[own] - removed[:, 0], "unique_fails": alone[own],
        "good_lost": removed[:, 1], "toxic_lost": removed[:, 2], "shapley": total[own]})


def audit_filters(docs: DataFrame, filters: Sequence[str], part_col: str = "part", good_col: str = "good",
                  toxic_col: str = "toxic") -> DataFrame:
    """One row for each part, order of ``filters`` and step in it.

    ``docs`` has one row for each document, with a boolean column for each filter: true means that the
    document fails it, null counts as passed. Filters should have names of one letter, which make up
    ``filter_order``. A null part counts as the empty string; null ``good_col`` and ``toxic_col`` as false.

    kept: documents left after the step; removed: those that it takes; redundant: those that fail its filter
    but went earlier; unique_fails: those that fail no other filter; good_lost and toxic_lost: good and toxic
    ones among the removed; shapley: what its filter removes, summed over all orders. Every row counts.
    An empty table has no parts.
    """
    failed = sum((F.coalesce(F.col(name).cast("int"), F.lit(0)) * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    counts = docs.groupBy(F.coalesce(part_col, F.lit("")).alias("part"), failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("all"), F.count_if(good_col).alias("good"), F.count_if(toxic_col).alias("toxic"))
    names = list(filters)

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((3, 1 << len(names)), np.int64)
        table[:, rows["failed"]] = rows[["all", "good", "toxic"]].to_numpy().T
        # The first filter is the lowest bit, so its axis comes last.
        table = table.reshape(3, *[2] * len(names)).transpose(0, *range(len(names), 0, -1))
        result = audit_part(table, names)
        result.insert(0, "part", rows["part"].iloc[0])
        return result

    return counts.groupBy("part").applyInPandas(audit, AUDIT)


JUDGED = T.StructType([T.StructField(name, T.BooleanType()) for name in ("few_words", "repetitive", "capitals", "symbols")]
                      + [T.StructField("digest", T.BinaryType())])


@F.pandas_udf(JUDGED)
def _judge(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        data = text.encode()
        words = data.split()
        capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        symbols = len(data) - len(data.translate(None, b"#$%&*|"))
        rows.append((len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text),
                     symbols > 0, xxhash.xxh3_128_digest(data)))
    return pd.DataFrame(rows, columns=JUDGED.names)


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    part_col: str = "lang") -> DataFrame:
    """What :func:`audit_filters` needs of each document: its part, labels and five filters, named A to E.

    A: under 100 words; B: under 80 % of them distinct; C: over 10 % of the characters are A-Z; D: holds one of
    ``#$%&*|``; E: a document with a smaller id has the same text. A null text is empty. A document without an id
    has none smaller and fails no E. ``labels`` has ``id_col, quality, toxic``: 1 in any row of a document counts.
    """
    judged = docs.select(F.col(id_col).alias("id"), F.col(part_col).alias("part"),
                         _judge(F.coalesce(text_col, F.lit(""))).alias("_")).select("id", "part", "_.*")
    judged = store(judged)
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"),
                                                          F.max(F.col("toxic") == 1).alias("toxic"))
    # Both keys hold the id, so no group of copies meets in one task.
    return judged.join(first, ["id", "digest"], "left").join(known, "id", "left").select(
        "id", "part", "good", "toxic", F.col("few_words").alias("A"), F.col("repetitive").alias("B"),
        F.col("capitals").alias("C"), F.col("symbols").alias("D"),
        (F.col("id").isNotNull() & F.col("first").isNull()).alias("E"))
