"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF features is trained with
follow-the-regularised-leader steps under elastic-net penalties; a temperature
then calibrates its probabilities on sampled rows that training left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import unused

DIMENSIONS = 1 << 15
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_MIX = np.uint64(0x9E3779B97F4A7C15)
SLICE = 1 << 20


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of 1 to 3 characters of a whole text, and how often each occurs."""
    counts = np.zeros(DIMENSIONS, np.int64)
    lowered = text.lower()
    for at in range(0, len(lowered), SLICE):  # long texts go through in slices that overlap by two characters
        codes = np.frombuffer(lowered[max(0, at - 2):at + SLICE].encode("utf-32-le"), np.uint32).astype(np.uint64)
        seen = 2 if at else 0
        key = codes + np.uint64(1)
        for n in (1, 2, 3):
            if n > 1:
                key = key[:-1] * _MIX + codes[n - 1:]
            new = key[max(0, seen - n + 1):]
            counts += np.bincount(((new * _MIX) >> np.uint64(49)).astype(np.int64), minlength=DIMENSIONS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    """Trained weights: ``idf`` by feature, ``weights`` by feature and language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[found]
        return values / (np.sqrt(values @ values) or 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability; ``und`` and 0 without letters or languages."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        found, counts = grams(text)
        p = _softmax(self.features(found, counts) @ self.weights[found] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _train(rows: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int, l1: float, l2: float, rate: float,
           epochs: int) -> np.ndarray:
    """Follow the regularised leader, one row at a time, over (features, values, language) rows."""
    z, n = np.zeros((2, DIMENSIONS, n_languages))

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((1.0 + np.sqrt(ni)) / rate + l2))

    turns = np.random.default_rng(0)
    for _ in range(epochs):
        for i in turns.permutation(len(rows)):
            found, values, language = rows[i]
            w = weights(z[found], n[found])
            error = _softmax(values @ w)
            error[language] -= 1.0
            step = values[:, None] * error
            n_new = n[found] + step * step
            z[found] += step - (np.sqrt(n_new) - np.sqrt(n[found])) / rate * w
            n[found] = n_new
    return weights(z, n)


def fit_languages(docs: DataFrame, sample_per_language: int = 500, l1: float = 0.002, l2: float = 0.01,
                  rate: float = 1.0, epochs: int = 5, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Train on the labelled rows of ``docs``; rows without label or text teach nothing.

    Document frequencies cover all labelled rows. The regression is fitted on the driver on about
    ``sample_per_language`` rows of each language, drawn by the hash of their id; every fifth of
    them is kept for the temperature. Without labelled rows the model knows no language.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(DIMENSIONS), np.zeros((DIMENSIONS, 0)))

    def frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(DIMENSIONS, np.int64)
        for frame in frames:
            for text in frame.iloc[:, 0]:
                total[grams(text)[0]] += 1
        found = np.flatnonzero(total)
        yield pd.DataFrame({"feature": found, "n": total[found]})

    counted = labelled.select(text_col).mapInPandas(frequencies, "feature long, n long")
    documents = np.zeros(DIMENSIONS)
    for feature, n in counted.groupBy("feature").agg(F.sum("n")).toLocalIterator():
        documents[feature] = n
    idf = np.log((1.0 + sum(sizes.values())) / (1.0 + documents)) + 0.1

    @F.pandas_udf("features array<int>, counts array<int>")
    def sampled_grams(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([grams(t) for t in texts], columns=["features", "counts"])

    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_per_language / n))])
    drawn = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 20)) < share[F.col(lang_col)] * (1 << 20)
    sample = (labelled.where(drawn).select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("draw"),
                                           sampled_grams(text_col).alias("g")).select("lang", "draw", "g.*").toPandas()
              .sort_values("draw", kind="stable"))
    model = LanguageModel(languages, idf, np.zeros((DIMENSIONS, len(languages))))
    rows = [(f := np.asarray(r.features), model.features(f, np.asarray(r.counts)), languages.index(r.lang))
            for r in sample.itertuples()]
    rows = [(f, v, k) for f, v, k in rows if len(f)]
    held = rows[::5]
    model.weights = _train([r for i, r in enumerate(rows) if i % 5] or rows, len(languages), l1, l2, rate, epochs)
    if held:
        scores, truth = np.array([v @ model.weights[f] for f, v, _ in held]), [k for *_, k in held]
        grid = np.geomspace(0.05, 5.0, 60)
        model.temperature = float(min(grid, key=lambda t: -np.log(
            _softmax(scores / t)[np.arange(len(held)), truth] + 1e-12).mean()))
    return model


def has_letters(text: str = "text") -> Column:
    """Whether a text has a letter, so that its language could be told; false for null."""
    @F.pandas_udf("boolean")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(t and _LETTER.search(t)) for t in texts], dtype=bool)

    return search(text)


def language_of(model: LanguageModel, text: str = "text") -> Column:
    """A text's ``lang_pred`` and ``score`` (its calibrated probability) as a struct.

    ``und`` with score 0 marks texts that are null or have no letter. Only the text is looked at.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    # So marked, it isn't run again for a filter on its result.
    return predict.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` as :func:`language_of` gives them, replacing columns of these names."""
    rows = docs.drop("lang_pred", "score")
    found = unused(rows, "_found")
    return rows.withColumn(found, language_of(model, text_col)).select(*rows.columns, f"{found}.*")
