"""Toxicity by maximum-scoring segments: passages whose words speak for the toxic label.

Each word scores its log-odds between toxic and clean labelled texts, smoothed by a Dirichlet
prior after the words' use in both. A linear scan finds every stretch of words whose total
can't grow at either end. By chance, the best stretch of a clean text grows with the logarithm
of its length (an extreme-value law); scores are calibrated for that on texts that their own
weights haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.llm.staging import staged
from civitas.llm.texts import TextGroup, WORD_BYTES, Words, find_words, mix, span_hashes, text_groups
from civitas.sources.tables import read_table

#: Bytes at the start of a longer word that stand for the word while it is unknown.
STEM = 4
#: What every word costs a passage, so that lone words far apart form passages of their own.
WORD_COST = 0.05
#: Passages from this score on are reported as significant; in nats.
SIGNIFICANT = 1.0
#: A word or stem has a weight only if it stands in this share of the toxic texts.
SUPPORT = 0.01
#: So many times more toxic than clean texts must hold it; other words tell of topic or language.
MOSTLY = 5
#: Most words and stems with a weight, those with the most evidence first: 16 bytes each.
MODEL_SIZE = 100_000
#: The prior counts as so many times the labelled texts.
PRIOR = 1.0
#: Most labelled texts to learn from, chosen by the hash of their ``doc_id``: 16 bytes each.
MOST_LABELS = 50_000


@dataclass(frozen=True)
class Weights:
    """Log-odds of hashed words and stems, sorted by hash."""

    hashes: np.ndarray
    scores: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The weight of each hash; not a number where it has none."""
        if not len(self.hashes):
            return np.full(len(hashes), np.nan)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.scores[at], np.nan)


def _stems(group: TextGroup, words: Words) -> np.ndarray:
    return mix(span_hashes(group.data, words.starts, np.minimum(words.ends, words.starts + STEM), True))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and stems of each text, once each, counted over a group of texts by fold and label."""
    for batch in batches:
        kind = batch.column("fold").to_numpy() * 2 + batch.column("toxic").to_numpy()
        for group in text_groups(batch.column("text")):
            words = find_words(group, WORD_BYTES, True)
            hashes = np.concatenate([words.hashes, _stems(group, words)])
            own = kind[group.first + np.concatenate([words.row, words.row])]
            row = np.concatenate([words.row, words.row]).astype(np.uint64)
            once = np.unique(mix(hashes) ^ mix(row), return_index=True)[1]
            for k in np.unique(own):
                found, counts = np.unique(hashes[once[own[once] == k]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), k, np.int32)), pa.array(counts)], ["feature", "kind", "n"])


def _weigh(counts: DataFrame, texts: dict[int, int], folds: tuple[int, ...]) -> Weights:
    """Log-odds with a Dirichlet prior from the counts of the given folds.

    Only words whose split between the labels is too uneven for chance have a weight. As many
    words are tried, a likelihood ratio that one in all of them would reach doesn't suffice.
    """
    n_clean, n_toxic = (sum(texts.get(2 * f + toxic, 0) for f in folds) for toxic in (0, 1))
    clean, toxic = (sum(F.col(f"k{2 * f + toxic}") for f in folds) for toxic in (0, 1))
    if not n_clean or not n_toxic:
        return Weights(np.empty(0, np.uint64), np.empty(0))
    prior = (clean + toxic) * PRIOR
    odds = lambda n, total: F.log((n + prior) / (total * 1.0 + PRIOR * (n_clean + n_toxic)))
    weight = odds(toxic, n_toxic) - odds(clean, n_clean)
    surprise = lambda n, total: F.when(n > 0, n * F.log(n * (n_clean + n_toxic) / ((clean + toxic) * total))).otherwise(0.0)
    tried = counts.where(toxic > 1)
    chosen = (
        tried.where((toxic >= SUPPORT * n_toxic) & (toxic >= MOSTLY * clean))
        .select("feature", weight.alias("weight"), (2 * (surprise(toxic, n_toxic) + surprise(clean, n_clean))).alias("evidence"))
        .where(F.col("evidence") > 2 * float(np.log(max(tried.count(), 1))))
        .orderBy(F.desc("evidence"), "feature").limit(MODEL_SIZE).toPandas()
    )
    hashes = chosen["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Weights(hashes[order], chosen["weight"].to_numpy()[order])


def segments(places: np.ndarray, scores: np.ndarray, cost: float = WORD_COST) -> list[tuple[int, int, float]]:
    """Every maximal stretch of words, given the places and scores of those above zero.

    All other words cost ``cost``. Returns first place, last place and total of each stretch,
    in order: no stretch gains from more or fewer words at its ends. Each word is passed once;
    a stretch found is joined with earlier ones only while that raises its total.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total, before = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= cost * (place - before - 1)
        first, left, right = place, total, total + score
        total, before = right, place
        at = len(found) - 1
        while at >= 0:
            while at >= 0 and found[at][2] >= left:
                at -= 1
            if at < 0 or found[at][3] >= right:
                break
            first, left = found[at][0], found[at][2]
            del found[at:]
            at -= 1
        found.append((first, place, left, right))
    return [(first, last, right - left) for first, last, left, right in found]


def _passages(group: TextGroup, weights: Weights) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    """The number of words of each text and its stretches of toxic words."""
    words = find_words(group, WORD_BYTES, True)
    scores = weights.of(words.hashes)
    scores = np.where(np.isnan(scores), weights.of(_stems(group, words)), scores)
    above = np.flatnonzero(scores > WORD_COST)
    places, scores = words.position()[above], scores[above] - WORD_COST
    bounds = np.searchsorted(words.row[above], np.arange(len(group) + 1))
    return np.diff(words.bounds), [segments(places[a:b], scores[a:b]) if b > a else [] for a, b in zip(bounds[:-1], bounds[1:])]


def _best(passages: list[list[tuple[int, int, float]]]) -> np.ndarray:
    """The evidence of each text: the total of its significant passages, or of its best one."""
    return np.array([max(sum(s for *_, s in p if s >= SIGNIFICANT), max((s for *_, s in p), default=0.0)) for p in passages])


def _levels(by_fold: dict[int, Weights]):
    """Counts of texts by label, rounded evidence and rounded logarithm of length, by weights of the other fold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold, toxic = batch.column("fold").to_numpy(), batch.column("toxic").to_numpy()
            for group in text_groups(batch.column("text")):
                own = slice(group.first, group.first + len(group))
                best = np.zeros(len(group))
                for f, weights in by_fold.items():
                    n_words, passages = _passages(group, weights)
                    best = np.where(fold[own] == f, _best(passages), best)
                level = np.round(4 * np.minimum(best, 50)).astype(np.int32)
                length = np.round(2 * np.log1p(n_words)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(length), pa.array(toxic[own])], ["level", "length", "toxic"])

    return count


def _calibrate(levels: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on evidence and log length, by Newton's method with a weak pull to 0."""
    x = np.column_stack([np.ones(len(levels)), levels / 4, lengths / 2])
    fit, pull = np.array([-2.0, 1.0, 0.0]), np.diag([0.01, 0.01, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (counts * (toxic - p)) - pull @ fit
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + pull, slope)
        fit = fit + np.clip(step, -1, 1)
    return fit


@dataclass(frozen=True)
class Model:
    """Weights of words, and the calibration: constant, factor of evidence, factor of log length."""

    weights: Weights
    calibration: np.ndarray


def train(labelled: DataFrame) -> Model:
    """Learn from every row of ``labelled``: ``text``, ``toxic`` (0 or 1) and ``fold`` (0 or 1).

    The folds only serve the calibration: texts of each are scored by weights from the other.
    Rows with a null label are left out. Without rows of both labels, every score is low.
    """
    rows = labelled.select(F.coalesce(F.col("text"), F.lit("")).alias("text"), F.col("toxic").cast("int"), F.col("fold").cast("int")).where("toxic in (0, 1)")
    texts = {2 * r["fold"] + r["toxic"]: r["count"] for r in rows.groupBy("fold", "toxic").count().collect()}
    counted = rows.mapInArrow(_features, "feature long, kind int, n long").groupBy("feature")
    # Three sets of weights are chosen from these counts.
    counts = counted.agg(*[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"k{k}") for k in range(4)]).where("k1 + k3 > 1").persist()
    weights, by_fold = _weigh(counts, texts, (0, 1)), {f: _weigh(counts, texts, (1 - f,)) for f in (0, 1)}
    counts.unpersist()
    levels = rows.mapInArrow(_levels(by_fold), "level int, length int, toxic int").groupBy("level", "length", "toxic").count().toPandas()
    return Model(weights, _calibrate(*(levels[c].to_numpy(float) for c in ("level", "length", "toxic", "count"))))


SCORES = "doc_id long, n_words long, score double, passages array<struct<start:int,end:int,score:double>>"


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """Score the whole ``text`` of every row of ``documents`` (``doc_id``, ``text``).

    Returns one row for each row: ``doc_id``, ``n_words``, ``score`` (the chance of a toxic
    label) and the significant ``passages``: first word, end and score. A null text has no
    words and the score of an empty one; repeated rows score alike.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("text")):
                n_words, passages = _passages(group, model.weights)
                odds = model.calibration @ np.stack([np.ones(len(group)), np.minimum(_best(passages), 50), np.log1p(n_words)])
                significant = [[{"start": a, "end": b + 1, "score": s} for a, b, s in p if s >= SIGNIFICANT] for p in passages]
                columns = [
                    batch.column("doc_id").slice(group.first, len(group)), pa.array(n_words), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30)))),
                    pa.array(significant, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "score", "passages"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, SCORES)


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document below ``root``, learnt from the labels of two thirds of them."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    remainder = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3))
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(remainder != 1)
    labels = labels.where("toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELS)
    # Sent to the documents, so that no text is moved to meet its label.
    labelled = documents.where(remainder != 1).join(F.broadcast(staged(labels, "labels")), "doc_id").withColumn("fold", (remainder == 2).cast("int"))
    scored = score_documents(documents, train(labelled))
    return scored.select("doc_id", (remainder == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
