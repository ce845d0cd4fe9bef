"""Document quality scores from statistics of the text.

A document is described by statistics of its characters, words and lines.
Random Fourier features of these approximate a Gaussian kernel, ridge
regression on the features gives a raw score, and isotonic regression
turns that into the chance that a reader would label the document good.

Training sums one matrix in each partition and adds the matrices up, so
its cost for the driver depends on the number of features only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.annotate import annotate, quoted
from playmart.llm.text_arrays import SPACE_SEPARATED, slices, text_bytes, word_hashes

FEATURES = 256
WIDTH = 8.0
RIDGE = 1e-3
RESULT = "array<double>"

_codes = np.arange(256)
_letter = ((_codes | 32) >= 97) & ((_codes | 32) <= 122) & (_codes < 128)
#: Kinds of bytes whose shares describe a text.
_KINDS = (
    _letter & (_codes >= 97),
    _letter & (_codes < 97),
    (_codes >= 48) & (_codes <= 57),
    ~SPACE_SEPARATED,
    _codes >= 128,
    np.isin(_codes, list(b".,;:'\"?-()")),
    ~_letter & (_codes > 32) & (_codes < 127) & ~((_codes >= 48) & (_codes <= 57)) & ~np.isin(_codes, list(b".,;:'\"?-()")),
)


def statistics(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text; an empty text has zeros."""
    hashes, starts, ends, bounds = word_hashes(raw, offsets, SPACE_SEPARATED, True)
    n_bytes = np.diff(offsets).astype(float)
    n_words = np.diff(bounds).astype(float)
    words = np.maximum(n_words, 1)

    def per_document(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.float64)])
        return sums[edges[1:]] - sums[edges[:-1]]

    columns = [np.log1p(n_bytes), np.log1p(n_words)]
    columns += [per_document(kind[raw], offsets) / np.maximum(n_bytes, 1) for kind in _KINDS]
    length = (ends - starts).astype(float)
    mean = per_document(length, bounds) / words
    spread = np.sqrt(np.maximum(per_document(length * length, bounds) / words - mean * mean, 0))
    symbol = _KINDS[-1]
    columns += [np.log1p(mean), np.log1p(spread), per_document(symbol[raw[ends - 1]], bounds) / words if len(ends) else mean]
    repeated = np.zeros(len(hashes), bool)
    repeated[1:] = hashes[1:] == hashes[:-1]
    columns.append(per_document(repeated, bounds) / words)
    distinct, pairs, top = np.zeros_like(words), np.zeros_like(words), np.zeros_like(words)
    couples = hashes[1:] * np.uint64(31) + hashes[:-1]
    for d, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b > a:
            own = np.sort(hashes[a:b])
            cuts = np.flatnonzero(own[1:] != own[:-1]) + 1
            distinct[d] = len(cuts) + 1
            top[d] = np.diff(np.concatenate([[0], cuts, [b - a]])).max()
            two = np.sort(couples[a : b - 1])
            pairs[d] = (np.count_nonzero(two[1:] != two[:-1]) + 1) / (b - a - 1) if b - a > 1 else 1
    columns += [distinct / np.maximum(words, 1), distinct / np.sqrt(words), top / words, pairs]
    return np.nan_to_num(np.stack(columns, 1))


def document_statistics(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``row`` (the columns in ``keep``) and ``found``, the statistics of the whole text."""

    def describe(texts):
        raw, offsets = text_bytes(texts)
        out = []
        for i, j in slices(offsets):
            out += statistics(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]).tolist()
        return out

    return annotate(docs, text, keep, RESULT, describe)


@dataclass
class QualityModel:
    """Scaling of the statistics, random frequencies, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_points: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / FEATURES)
        return np.concatenate([waves, np.ones((len(z), 1))], 1)

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = self.raw(stats)
        # A small share of the raw score keeps the order inside flat parts of the curve.
        return 0.99 * np.interp(raw, self.raw_points, self.chances) + 0.01 * np.clip(raw, 0, 1)


def isotonic(places: np.ndarray, means: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours that fall until the means never fall; returns places and means of the pools."""
    pools: list[list[float]] = []
    for x, y, w in zip(places, means, weights):
        pools.append([x, y, w])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            (x1, y1, w1), (x2, y2, w2) = pools[-2], pools.pop()
            pools[-1] = [(x1 * w1 + x2 * w2) / (w1 + w2), (y1 * w1 + y2 * w2) / (w1 + w2), w1 + w2]
    return np.array([p[0] for p in pools]), np.array([p[1] for p in pools])


def fit(labelled: DataFrame, seed: int = 1) -> QualityModel | None:
    """Train on rows of ``stats`` (from ``document_statistics``) and ``label`` (0 or 1).

    A fifth of the rows, chosen by a hash of their statistics, is kept from
    the regression for the calibration.  Rows with a null are left out; None
    if no row remains.
    """
    rows = labelled.select("stats", F.col("label").cast("double").alias("label")).where("stats IS NOT NULL AND label IS NOT NULL")
    rows = rows.withColumn("later", F.pmod(F.xxhash64("stats"), F.lit(5)) == 0)
    size = rows.select(F.size("stats")).limit(1).collect()
    if not size:
        return None
    columns = [F.col("stats")[i] for i in range(size[0][0])]
    moments = rows.agg(*[f(c) for c in columns for f in (F.avg, F.stddev_pop)]).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array(moments[0::2]),
        np.maximum(np.array(moments[1::2]), 1e-6),
        rng.normal(0, 1 / WIDTH, (len(columns), FEATURES)),
        rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.array([0.0, 1.0]),
        np.array([0.0, 1.0]),
    )

    def sums(frames):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for frame in frames:
            if len(frame):
                x = model.features(np.stack(frame["stats"].to_numpy()))
                total += x.T @ np.concatenate([x, frame["label"].to_numpy()[:, None]], 1)
        yield pd.DataFrame({"part": [total.tobytes()]})

    def added(frames):
        total = np.zeros((FEATURES + 1) * (FEATURES + 2))
        for frame in frames:
            for part in frame["part"]:
                total += np.frombuffer(part)
        yield pd.DataFrame({"part": [total.tobytes()]})

    parts = rows.where(~F.col("later")).select("stats", "label").mapInPandas(sums, "part binary")
    total = sum(np.frombuffer(r[0]) for r in parts.repartition(4).mapInPandas(added, "part binary").collect())
    total = total.reshape(FEATURES + 1, FEATURES + 2)
    count = max(total[-1, -2], 1)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * count / FEATURES * np.eye(FEATURES + 1), total[:, -1])

    def raw_scores(frames):
        for frame in frames:
            if len(frame):
                raw = model.raw(np.stack(frame["stats"].to_numpy()))
                yield pd.DataFrame({"place": np.round(np.clip(raw, -1, 2), 3), "label": frame["label"]})

    # At most 3,001 places, whatever the number of rows.
    curve = rows.where("later").select("stats", "label").mapInPandas(raw_scores, "place double, label double")
    points = curve.groupBy("place").agg(F.avg("label"), F.count(F.lit(1))).orderBy("place").collect()
    if points:
        model.raw_points, model.chances = isotonic(*np.array(points, float).T)
    return model


def chance_of_good(stats_rows: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score rows of ``document_statistics``: ``row`` and ``score`` from 0 to 1.

    Without a model, because nothing was labelled, every score is 1, so that
    a filter keeps all documents.
    """

    def apply(batches):
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows:
                found = batch.column(1)
                stats = found.flatten().to_numpy(zero_copy_only=False).reshape(len(found), -1)
                score = np.ones(len(found)) if model is None else model.score(stats)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.clip(score, 0, 1))], names=["row", "score"])

    from pyspark.sql.types import DoubleType, StructField, StructType

    return stats_rows.mapInArrow(apply, StructType([stats_rows.schema["row"], StructField("score", DoubleType())]))
