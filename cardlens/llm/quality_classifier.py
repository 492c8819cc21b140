"""Document quality by co-training a classifier of the text and one of the metadata.

Both views start from the same labelled documents.  In each round both judge
every unlabelled document, and those that one view is sure of join the other's
training rows.  Labelled rows held back from all rounds calibrate each view
and weigh them against each other; a view that tells nothing ends up with
next to no weight.  The result scores every document.

Feature rows are made once, on the executors, and judged there in each round.
Two samples, drawn by a hash of the document ids, reach the driver to fit the
classifiers: at most ``sample_rows`` labelled documents, and in each round at
most ``exchanged_rows`` of all those that a view is sure of, half of them good
and half bad.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

SAMPLE_ROWS = 6_000
EXCHANGED_ROWS = 6_000
ROUNDS = 4
CONFIDENT = 0.97
WORD_SLOTS = 192
SLOTS = 64
WIDTHS = {"text": WORD_SLOTS + 8, "meta": SLOTS}


def text_features(text: str | None) -> np.ndarray:
    """Shares that describe the writing, and the words hashed into slots."""
    words = (text or "").split()
    counts = Counter(words)
    n, chars = max(1, len(words)), max(1, len(text or ""))
    slots = np.zeros(WORD_SLOTS, dtype=np.float32)
    for word, count in counts.items():
        slots[zlib.crc32(word.encode("utf-8", "replace")) % WORD_SLOTS] += min(count, 3)
    symbols = sum((text or "").count(c) for c in "#*$%&|<>!")
    shape = [len(counts) / n, 4 * symbols / chars, sum(c for w, c in counts.items() if w.isupper()) / n,
             sum(c for w, c in counts.items() if len(w) <= 3) / n, sum(c for w, c in counts.items() if len(w) == 1) / n,
             min(chars / n, 20) / 10, counts.most_common(1)[0][1] / n if counts else 0, np.log10(n) / 4]
    return np.concatenate([np.array(shape, np.float32), slots / (np.linalg.norm(slots) or 1)])


def metadata_features(*values: object) -> np.ndarray:
    """Each metadata value hashed into a slot; numbers by their order of magnitude."""
    slots = np.zeros(SLOTS, dtype=np.float32)
    for i, value in enumerate(values):
        if isinstance(value, (int, float, np.number)) and not pd.isna(value):
            value = int(np.log2(max(float(value), 1)))
        slots[zlib.crc32(f"{i}:{value}".encode("utf-8", "replace")) % SLOTS] += 1
    return slots


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression, bias last, by Adam over all rows; both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)).astype(x.dtype)
    w, m, v = (np.zeros(x.shape[1], x.dtype) for _ in range(3))
    for step in range(1, steps + 1):
        gradient = x.T @ (weight * (_sigmoid(x @ w) - y)) + penalty * w
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        w = w - 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return w


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


@dataclass
class Model:
    """Both views' weights, and what calibrates and combines their log-odds."""

    views: list[np.ndarray]
    calibration: list[np.ndarray]
    combined: np.ndarray

    def score(self, features: list[np.ndarray]) -> np.ndarray:
        """Columns: probability by text, by metadata, and by both."""
        odds = [_odds(_odds(x, w)[:, None], c) for x, w, c in zip(features, self.views, self.calibration)]
        both = _odds(np.column_stack(odds), self.combined)
        return np.column_stack([_sigmoid(o) for o in (*odds, both)])


#: For each view, feature rows and labels to learn from, as the other one judges them.
Lessons = list[tuple[np.ndarray, np.ndarray]]


def co_train(labelled: list[np.ndarray], y: np.ndarray, exchange: Callable[[list[np.ndarray]], Lessons],
             rounds: int = ROUNDS) -> Model:
    """Fit both views; ``labelled`` holds each view's feature rows, ``exchange`` gives lessons from the views' weights."""
    held = np.arange(len(y)) % 4 == 0
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:  # nothing to tell apart: everything gets the known share
        share = np.log((y.sum() + 1) / ((1 - y).sum() + 1))
        return Model([np.zeros(x.shape[1] + 1) for x in labelled], [np.array([0.0, share])] * 2,
                     np.array([0.5, 0.5, 0.0]))
    views = [fit_logistic(x[~held], y[~held]) for x in labelled]
    for _ in range(rounds):
        views = [fit_logistic(np.vstack([x[~held], more]), np.concatenate([y[~held], judged]))
                 for x, (more, judged) in zip(labelled, exchange(views))]
    odds = [_odds(x[held], w)[:, None] for x, w in zip(labelled, views)]
    calibration = [fit_logistic(o, y[held], 1e-3) for o in odds]
    calibrated = np.column_stack([_odds(o, c) for o, c in zip(odds, calibration)])
    return Model(views, calibration, fit_logistic(calibrated, y[held], 1e-3))


def feature_rows(docs: DataFrame, labels: DataFrame, metadata: list[str], text: str, doc_id: str,
                 label: str) -> DataFrame:
    """Each document's features as bytes, its label or null as ``y``, and ``draw``, from 0 to 1 by its id."""

    @F.pandas_udf("struct<text: binary, meta: binary>")
    def features(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, *others in batches:
            yield pd.DataFrame({name: [row.tobytes() for row in x] for name, x in zip(WIDTHS, _features(texts, others))})

    known = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("y"))
             .withColumn("place", F.lit(0).cast("long")))
    # Documents without an id are told apart by their place, so they spread over the join's partitions.
    place = F.when(F.col(doc_id).isNull(), F.monotonically_increasing_id()).otherwise(0)
    rows = docs.select(F.col(doc_id).alias("id"), place.alias("place"), features(text, *metadata).alias("features"))
    draw = F.shiftrightunsigned(F.xxhash64("id", "place", F.lit(11)), 11) / float(1 << 53)
    return rows.join(known, ["id", "place"], "left").select("id", "y", draw.alias("draw"), "features.*")


def _matrix(rows: pd.DataFrame, view: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[view]), np.float32).reshape(-1, WIDTHS[view])


def confident_rows(unlabelled: DataFrame, views: list[np.ndarray], most: int) -> Lessons:
    """Judge all of ``unlabelled``; from what each view is sure of, draw at most ``most`` rows for the other."""

    def verdict(view: str, weights: np.ndarray) -> Column:
        @F.pandas_udf("int")
        def judge(rows: pd.Series) -> pd.Series:
            p = _sigmoid(_odds(_matrix({view: rows}, view), weights))
            return pd.Series(np.where(p >= CONFIDENT, 1, np.where(p <= 1 - CONFIDENT, 0, -1)))

        return judge(view).alias(f"by_{view}")

    judged = unlabelled.select("*", *map(verdict, WIDTHS, views))
    kinds = [(f"by_{view}", good) for view in WIDTHS for good in (0, 1)]
    found = judged.agg(*(F.count_if(F.col(by) == good) for by, good in kinds)).first()
    # A little more than the wanted share is drawn, and the surplus cut off, so that chance leaves no sample short.
    wanted = [(F.col(by) == good) & (F.col("draw") <= (most // 2 * 1.1 + 50) / max(n, 1))
              for (by, good), n in zip(kinds, found)]
    drawn = judged.where(wanted[0] | wanted[1] | wanted[2] | wanted[3]).toPandas().sort_values(["draw", "id"])
    lessons = []
    for view, by in (("text", "by_meta"), ("meta", "by_text")):
        rows = pd.concat([drawn[drawn[by] == good].head(most // 2) for good in (0, 1)])
        lessons.append((_matrix(rows, view), rows[by].to_numpy(np.float32)))
    return lessons


def fit(docs: DataFrame, labels: DataFrame, metadata: list[str], text: str = "text", doc_id: str = "doc_id",
        label: str = "quality", sample_rows: int = SAMPLE_ROWS, exchanged_rows: int = EXCHANGED_ROWS) -> Model:
    """Co-train on ``docs``; ``labels`` gives 1 for good documents and 0 for bad ones."""
    rows = feature_rows(docs, labels, metadata, text, doc_id, label).persist(StorageLevel.DISK_ONLY)
    try:
        known, unlabelled = rows.where("y IS NOT NULL"), rows.where("y IS NULL")
        share = (sample_rows * 1.1 + 50) / max(known.count(), 1)
        chosen = known.where(F.col("draw") <= share).toPandas().sort_values(["draw", "id"]).head(sample_rows)
        return co_train([_matrix(chosen, view) for view in WIDTHS], chosen["y"].to_numpy(np.float32),
                        lambda views: confident_rows(unlabelled, views, exchanged_rows))
    finally:
        rows.unpersist()


def _features(texts: pd.Series, metadata: list[pd.Series]) -> list[np.ndarray]:
    return [np.vstack([np.zeros((0, WORD_SLOTS + 8), np.float32), *map(text_features, texts)]),
            np.vstack([np.zeros((0, SLOTS), np.float32), *(metadata_features(*m) for m in zip(*metadata))])]


def score_documents(docs: DataFrame, labels: DataFrame, metadata: list[str], text: str = "text",
                    **options) -> DataFrame:
    """``docs`` with a struct ``quality``: by_text, by_metadata and probability, each from 0 to 1.

    Every document is scored over its whole text.  Null texts count as
    empty and null metadata as a value of its own.  Without labels of both
    kinds every document gets the share of good labels.
    """
    model = fit(docs, labels, metadata, text, **options)

    @F.pandas_udf("struct<by_text: double, by_metadata: double, probability: double>")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, *others in batches:
            yield pd.DataFrame(model.score(_features(texts, others)), columns=["by_text", "by_metadata", "probability"])

    return docs.withColumn("quality", score(text, *metadata))
