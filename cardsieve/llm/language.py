"""Language identification by the nearest of several centroids per language.

A text is a vector of weighted counts of its byte trigrams, scaled to length one. The
labelled vectors of each language are clustered, so that one language may have several
centroids: one for each kind of text written in it. A text gets the language of the
centroid with the largest cosine, and is marked as rejected if it lies further from that
centroid than the language's own texts do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most about so many labelled texts of each language take part in learning.
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS = 4
DIMENSIONS = 1 << 14
UNKNOWN = "und"
SEED = 11
#: Texts further away than this quantile of a language's own ones are rejected.
REJECT_QUANTILE = 0.002

_NO_DIGIT = re.compile(r"[^\W\d_]")
_ONLY_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_PIECE = 1 << 20


def has_letter(text: str) -> bool:
    """Whether a text has a letter; fractions, circled and Roman numerals are none."""
    return any(found[0].isalpha() for found in _NO_DIGIT.finditer(text))


def gram_counts(text: str) -> np.ndarray:
    """Hashed counts of the trigrams in a text's lower-case words, word ends included."""
    counts = np.zeros(DIMENSIONS)
    for at in range(0, len(text), _PIECE):
        data = f" {text[at:at + _PIECE + 2].lower()} ".encode("utf-8", "replace").translate(_ONLY_LETTERS)
        codes = np.frombuffer(data, np.uint8)
        codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]].astype(np.uint32)
        grams = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16
        counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(18), minlength=DIMENSIONS)
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, number: int, seed: int = SEED, rounds: int = 12) -> np.ndarray:
    """Up to ``number`` centroids of unit vectors, by spherical k-means from spread-out starts."""
    pick = np.random.default_rng(seed)
    centres, nearest = vectors[[pick.integers(len(vectors))]], np.full(len(vectors), -1.0)
    while len(centres) < min(number, len(vectors)):
        nearest = np.maximum(nearest, vectors @ centres[-1])
        apart = np.clip(1 - nearest, 0, None) ** 2
        if apart.sum() < 1e-9:
            break
        centres = np.vstack([centres, vectors[pick.choice(len(vectors), p=apart / apart.sum())]])
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(1)
        centres = _unit(np.array([vectors[own == k].sum(0) if (own == k).any() else c for k, c in enumerate(centres)]))
    return centres


@dataclass
class Centroids:
    """Weights of the trigrams, and the centroids with their languages and least cosines."""

    weights: np.ndarray
    centres: np.ndarray
    languages: np.ndarray
    least: np.ndarray

    def vector(self, text: str) -> np.ndarray:
        return _unit(np.log1p(gram_counts(text)) * self.weights)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine, rejected)."""
        if not text or not len(self.centres) or not has_letter(text):
            return UNKNOWN, 0.0, True
        cosines = self.centres @ self.vector(text)
        best = int(cosines.argmax())
        return str(self.languages[best]), float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < self.least[best])


def learn_centroids(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE,
                    centroids: int = CENTROIDS) -> Centroids:
    """Learn from the rows of ``labelled`` (doc_id, text, lang); rows with a null text or lang are ignored.

    Where a language has more than ``sample_per_language`` texts, about as many are drawn
    by a hash of id and text.
    """
    rows = labelled.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    drawn = F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "text"), F.lit(1 << 30)) < float(1 << 30) * sample_per_language / F.col("n")
    sample = rows.join(F.broadcast(sizes), "lang").filter(drawn)  # a row for each language

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, seen = 0, np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                n, seen = n + 1, seen + (gram_counts(text.as_py()) > 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.r_[n, seen])], ["gram", "n"])

    totals = dict(sample.select("text").mapInArrow(weigh, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect())
    n_texts = totals.get(-1, 0)
    weights = np.log((1 + n_texts) / (1 + np.array([totals.get(i, 0) for i in range(DIMENSIONS)]))) + 0.05
    plain = Centroids(weights, np.zeros((0, DIMENSIONS)), np.array([]), np.array([]))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        vectors = np.array([plain.vector(t) for t in group.text if has_letter(t)], dtype=np.float32)
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centre": [], "least": []})
        centres = cluster(vectors, centroids)
        least = float(np.quantile((vectors @ centres.T).max(1), REJECT_QUANTILE))
        return pd.DataFrame({"lang": group.lang.iloc[0], "centre": list(centres), "least": least})

    found = sample.select("doc_id", "text", "lang").groupBy("lang").applyInPandas(
        fit, "lang string, centre array<float>, least double").toPandas().sort_values("lang", kind="stable")
    if not len(found):
        return plain
    return Centroids(weights, np.array(found.centre.tolist(), dtype=np.float32), found.lang.to_numpy(), found.least.to_numpy())


def identify_languages(docs: DataFrame, model: Centroids) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) of every whole text, from the text alone.

    ``score`` is the cosine to the nearest centroid. A text that is null or has no letter
    gets ``und``, score 0 and is rejected, as does every text where nothing was learned.
    Repeated rows are each identified; columns other than doc_id and text are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(model.identify(t.as_py()) for t in batch.column(1)))) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found[0], pa.string()), pa.array(found[1], pa.float64()), pa.array(found[2], pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")
