"""Quality rules on how well a public vocabulary fits a text, beside plain repetition rules."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import store
from headway.llm.packing import Encoder

SYMBOLS = "#*$%&|<>"
MEASURES = ("chars_per_token", "byte_share", "entropy")
#: Width of a band in quartile ranges on both sides of the quartiles, and its least width for each measure.
REACH = 3.5
LEAST_REACH = {"chars_per_token": 0.1, "byte_share": 0.05, "entropy": 0.15}


#: Scripts, for the band of texts whose language isn't known.
SCRIPTS = {name: regex.compile(rf"\p{{{name}}}+") for name in (
    "Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Bengali", "Tamil", "Thai", "Han", "Hiragana", "Katakana", "Hangul")}


def main_script(text: str) -> str:
    """The script of most of the text's letters, the first listed if tied; empty without any."""
    sizes = {name: sum(map(len, letters.findall(text))) for name, letters in SCRIPTS.items()}
    best = max(sizes, key=sizes.get)
    return best if sizes[best] else ""


def repeated_words(words: list[bytes]) -> int:
    """Words within three-word windows that occur twice or more in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(words), bool)
    for twice in (order[1:][same], order[:-1][same]):
        for shift in range(3):
            covered[twice + shift] = True
    return int(covered.sum())


class Fertility:
    """How well a byte-level vocabulary fits texts."""

    def __init__(self, ranks_file: str):
        self.encoder = Encoder(ranks_file)
        #: Tokens that hold a single byte of a longer character: the vocabulary has no better piece for it.
        self.is_byte = np.array([len(token) == 1 and token[0] > 127 for token in self.encoder.tokens])

    def measure(self, text: str, chars: int) -> tuple[float | None, float | None, float | None]:
        """Characters per token, share of tokens that are single bytes, and entropy of the tokens from 0 to 1."""
        if not chars:
            return None, None, None
        ids = np.array(self.encoder(text))
        counts = np.bincount(ids)
        counts = counts[counts > 0]
        share = counts / len(ids)
        entropy = -(share * np.log(share)).sum() / np.log(max(2, min(len(ids), len(self.is_byte))))
        return chars / len(ids), float(self.is_byte[ids].mean()), float(entropy)


def measure_quality(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """Word, line and token measures of every document, with its language, or else its main script; a null text has no words."""
    names = ["_band", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *MEASURES]

    def rows(texts: pd.Series, languages: pd.Series, fertility: Fertility) -> Iterator[tuple]:
        for text, language in zip(texts, languages):
            text = text or ""
            words = text.encode().split()
            chars = len(text) - sum(text.count(c) for c in " \t\n\v\f\r")
            lines = Counter(line for line in text.split("\n") if line.strip(" \t\n\v\f\r"))
            band = f"script {main_script(text)}" if language is None else language
            yield (band, len(words), chars, sum(text.count(c) for c in SYMBOLS), lines.total() - len(lines), repeated_words(words),
                   *fertility.measure(text, chars))

    @F.pandas_udf("_band string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "chars_per_token double, byte_share double, entropy double")
    def measure(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        fertility = Fertility(ranks_file)
        for texts, languages in batches:
            yield pd.DataFrame(list(rows(texts, languages, fertility)), columns=names)

    return docs.select(id_col, measure(text_col, F.col(lang_col).cast("string")).alias("_m")).select(id_col, "_m.*")


def apply_quality_rules(docs: DataFrame, ranks_file: str, min_words: int = 50, id_col: str = "doc_id",
                        text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Judge every document by repetition and by how a public vocabulary fits it.

    ``base_failed``: fewer than ``min_words`` words, or over half of the words stand in repeated three-word
    windows. ``kept``: not so, and all token measures lie in the bands of the document's language. A band
    reaches REACH quartile ranges beyond the quartiles of all documents of the language that pass the base rules;
    documents without a language share the band of their main script. Measures are null for texts without words.
    """
    measured = store(measure_quality(docs, ranks_file, id_col, text_col, lang_col).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"_{m}") for m in MEASURES]
    bands = measured.where(~F.col("base_failed")).groupBy("_band").agg(*quartiles)
    within = F.lit(True)
    for m in MEASURES:
        low, high = F.col(f"_{m}")[0], F.col(f"_{m}")[1]
        reach = F.greatest(REACH * (high - low), F.lit(LEAST_REACH[m]))
        within = within & F.col(m).between(low - reach, high + reach)
    return (measured.join(bands, "_band", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))
            .drop("_band", *[f"_{m}" for m in MEASURES]))
