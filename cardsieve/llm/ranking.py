"""Quality scores learned from preferences between documents (Bradley-Terry).

Of two documents, the better one is preferred with a probability that depends on the
difference of their scores alone. A score is a weighted sum of what can be measured on a
text; the weights minimise the logistic loss over differences of such measurements. A
quantile of the scores then separates good from bad documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.text import utf8
from cardsieve.operators.ordering import sequential_ids
from cardsieve.session import materialize

#: All labelled documents take part in learning, paired within random groups of about so many.
GROUP_DOCUMENTS = 20_000
#: So many documents of the rarer label are in each group, if need be in several groups.
GROUP_RARER = 1_000
PAIRS_PER_DOCUMENT = 8
SEED = 5

_KINDS = np.zeros(256, dtype=np.uint8)  # lower case or beyond ASCII: 0
for _kind, _characters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\x0b\f\r", b".,;:'\"()-", b"!?",
                                     b"#*$%&@^~+=", b"|<>{}[]\\/_`"), start=1):
    _KINDS[list(_characters)] = _kind
_TAG = re.compile(rb"</?[a-zA-Z][^<>]{0,200}>|https?://")


def measure(text: bytes) -> list[float]:
    """What a score can depend on: length, kinds of characters, repetition and layout."""
    words, size = text.split(), max(1, len(text))
    n = max(1, len(words))
    shares = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=8) / size
    seen = Counter(words)
    top = max(seen.values(), default=0)
    lines = [x for x in map(bytes.strip, text.split(b"\n")) if x]
    same_next = sum(map(bytes.__eq__, words, words[1:]))
    pairs = len(set(zip(words, words[1:]))) if len(words) > 1 else 1
    log_n = np.log1p(len(words))
    values = [log_n, len(words) < 10, len(words) < 30, len(words) < 50, len(b"".join(words)) / n / 10, *np.sqrt(shares[1:]),
              same_next / n, len(seen) / n, np.log(len(seen) + 1) / (log_n + 1), pairs / n, top / n,
              1 - len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(lines))),
              np.sqrt(len(_TAG.findall(text)) / n), text.count(b"\xef\xbf\xbd") > 0]
    return [float(v) for v in values]


def measurements(docs: DataFrame) -> DataFrame:
    """(doc_id, x): the measurements of every whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [measure(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text")).mapInArrow(
        run, "doc_id long, x array<double>")


@dataclass
class Ranking:
    """Weights of the standardised measurements, and the score that separates good from bad."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.spread, -8, 8) @ self.weights

    def chances(self, x: np.ndarray) -> np.ndarray:
        """How likely each document is preferred to one that lies on the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.scores(x) - self.threshold, -500, 500)))


    def pull(self, better: np.ndarray, worse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slope and curvature of the pairs' logistic likelihood, summed over the pairs."""
        apart = (np.clip((better - self.centre) / self.spread, -8, 8) - np.clip((worse - self.centre) / self.spread, -8, 8))
        wrong = 1 / (1 + np.exp(np.clip(apart @ self.weights, -500, 500)))
        return apart.T @ wrong, (apart * (wrong * (1 - wrong))[:, None]).T @ apart


def _fit(found: Ranking, number: int, pulls: Callable[[Ranking], tuple[np.ndarray, np.ndarray]], shrink: float, steps: int) -> Ranking:
    """Newton's method on the logistic loss of ``number`` pairs, whose summed pulls each step asks for."""
    for _ in range(steps):
        slope, curve = pulls(found)
        slope, curve = slope / number - shrink * found.weights, curve / number + shrink * np.eye(len(slope))
        step = np.linalg.solve(curve, slope)
        found.weights += step * min(1.0, 5 / (np.linalg.norm(step) + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return found


def learn_ranking(better: np.ndarray, worse: np.ndarray, shrink: float = 1e-4, steps: int = 30) -> Ranking:
    """The ranking under which row i of ``better`` is most likely preferred to row i of ``worse``."""
    both = np.concatenate([better, worse])
    found = Ranking(both.mean(0), both.std(0) + 1e-9, np.zeros(both.shape[1]))
    return _fit(found, len(better), lambda now: now.pull(better, worse), shrink, steps)


def draw_pairs(x: np.ndarray, good: np.ndarray, pairs_per_document: int, seed) -> tuple[np.ndarray, np.ndarray]:
    """Random pairs of a good and a bad document, in which each document occurs."""
    pick, good_at, bad_at = np.random.default_rng(seed), np.flatnonzero(good), np.flatnonzero(~good)
    number = pairs_per_document * max(len(good_at), len(bad_at)) if len(good_at) and len(bad_at) else 0
    draw = lambda at: np.resize(pick.permutation(at), number)
    return x[draw(good_at)], x[pick.permutation(draw(bad_at))]


def rank_by_labels(x: np.ndarray, good: np.ndarray, pairs_per_document: int = PAIRS_PER_DOCUMENT, seed: int = SEED,
                   share: dict[bool, float] | None = None) -> Ranking:
    """Learn from pairs of a good and a bad document; the threshold is the quantile that the bad ones fill.

    ``share`` tells which part of all good and of all bad documents was drawn, so that the
    quantile is that of all of them.
    """
    bad_at = np.flatnonzero(~good)
    if good.all() or not good.any():
        return _one_label(x.shape[1], bool(good.any()))
    found = learn_ranking(*draw_pairs(x, good, pairs_per_document, seed))
    scores, stands_for = found.scores(x), np.where(good, *(1 / (share or {}).get(g, 1.0) for g in (True, False)))
    order = np.argsort(scores)
    middle = np.cumsum(stands_for[order]) - stands_for[order] / 2
    below = (middle - middle[0]) / (middle[-1] - middle[0])
    found.threshold = float(np.interp(stands_for[bad_at].sum() / stands_for.sum(), below, scores[order]))
    return found


def _one_label(width: int, good: bool) -> Ranking:
    """The ranking that gives every document the same label."""
    return Ranking(np.zeros(width), np.ones(width), np.zeros(width), -1.0 if good else 1.0)


def _packed_groups(rows: DataFrame, counts: dict[bool, int], group_documents: int) -> DataFrame:
    """(number, x, good): random groups of labelled documents, each packed into one row.

    Where one label is rare, its documents are in several groups, so that every document of the
    other one finds partners.
    """
    groups = -(-sum(counts.values()) // group_documents)
    copies = {g: min(groups, -(-groups * min(GROUP_RARER, group_documents // 2) // n)) for g, n in counts.items()}
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("good"), copies[True]).otherwise(copies[False]) - 1))
    dealt = rows.withColumn("copy", copy).withColumn("number", F.pmod(F.xxhash64(F.lit(SEED), "doc_id") + F.col("copy"), F.lit(groups)))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id").combine_chunks()
        x = group["x"].combine_chunks().flatten().to_numpy()
        good = group["good"].to_numpy().astype(bool)
        return pa.table({"number": group["number"][:1], "x": pa.array([x.tobytes()], pa.binary()), "good": pa.array([good.tobytes()], pa.binary())})

    return materialize(dealt.groupBy("number").applyInArrow(pack, "number long, x binary, good binary"), "labelled_groups")


def _summed(groups: DataFrame, measure_pairs: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all groups of what ``measure_pairs`` finds on a group's pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in batch.to_pylist():
                good = np.frombuffer(row["good"], bool)
                found = measure_pairs(*draw_pairs(np.frombuffer(row["x"]).reshape(len(good), -1), good, PAIRS_PER_DOCUMENT, SEED + row["number"]))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = groups.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(sums.collect())])  # one row for each number


def learn_from_labels(rows: DataFrame, group_documents: int = GROUP_DOCUMENTS) -> Ranking | None:
    """The ranking by all of ``rows`` (doc_id, x, good), without a null and with one row for each document."""
    counts = {r.good: r.n for r in rows.groupBy("good").agg(F.count("*").alias("n")).collect()}  # two rows at most
    if not counts:
        return None
    width = len(rows.first().x)
    if len(counts) == 1:
        return _one_label(width, True in counts)
    groups = _packed_groups(rows, counts, group_documents)
    number, *sums = _summed(groups, lambda a, b: np.concatenate([[len(a)], (a + b).sum(0)]))
    centre = np.array(sums) / number / 2
    squares = _summed(groups, lambda a, b: ((a - centre) ** 2 + (b - centre) ** 2).sum(0))
    found = Ranking(centre, np.sqrt(squares / number / 2) + 1e-9, np.zeros(width))

    def pulls(now: Ranking) -> tuple[np.ndarray, np.ndarray]:
        flat = _summed(groups, lambda a, b: np.concatenate([part.ravel() for part in now.pull(a, b)]))
        return flat[:width], flat[width:].reshape(width, width)

    found = _fit(found, number, pulls, 1e-4, 30)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.scores(x))], ["doc_id", "score"])

    placed = sequential_ids(rows.select("doc_id", "x").mapInArrow(score, "doc_id long, score double"), ["score", "doc_id"], "place")
    at = counts[False] / sum(counts.values()) * (sum(counts.values()) - 1)  # the quantile that the bad ones fill
    near = [r.score for r in placed.where(F.col("place").isin(int(at) + 1, int(at) + 2)).orderBy("place").collect()]
    found.threshold = float(near[0] + (near[-1] - near[0]) * (at - int(at)))
    return found


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted) of every document.

    ``labels`` holds (doc_id, good boolean) of the documents to learn from; rows with a
    null are ignored, and all others take part. ``score`` is between 0 and 1, ``predicted``
    is 1 from 0.5 on. Null and empty texts are scored like any other; with labels of one
    kind only, all documents get that one, and without labels all get 0. Repeated rows
    are each scored, and columns other than doc_id and text are ignored.
    """
    measured = materialize(measurements(docs), "measurements")
    known = labels.dropna(subset=["doc_id", "good"]).groupBy("doc_id").agg(F.max("good").alias("good"))
    ranking = learn_from_labels(materialize(measured.join(known, "doc_id").dropDuplicates(["doc_id"]), "labelled"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            score = ranking.chances(flat) if ranking else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return measured.mapInArrow(run, "doc_id long, score double, predicted int")
