"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of fixed-length
windows; the strongest response of each filter in a window goes to a
softmax over the languages.  A document's scores are the mean over all its
windows, so every byte of it counts.  The network is trained here, in
numpy, on labelled documents.

A filter's response to a byte at a given place is one number, so the
trained network is kept as tables from bytes to responses.  Applying it
takes lookups and additions, and no matrix of one-hot bytes is ever built.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.annotate import annotate, quoted
from playmart.llm.text_arrays import LOWER, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"
RESULT = "struct<lang string, score double>"
_CHUNK = 512


@dataclass
class ByteNetwork:
    """Response tables by filter width, each (width, 256, filters), and the output layer."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of every filter in every window, and where it is."""
        strongest, places = [], []
        for table in self.tables:
            width = len(table)
            total = table[0][windows[:, : WINDOW - width + 1]]
            for k in range(1, width):
                total += table[k][windows[:, k : WINDOW - width + 1 + k]]
            place = total.argmax(1)
            strongest.append(np.take_along_axis(total, place[:, None], 1)[:, 0])
            places.append(place)
        return np.concatenate(strongest, 1) + self.bias, np.concatenate(places, 1)

    def pair_tables(self) -> list[list[np.ndarray]]:
        """By filter width, the responses to two neighbouring bytes at once (and to a last single one)."""
        return [
            [
                (t[k][:, None] + t[k + 1][None]).reshape(-1, FILTERS) if k + 1 < len(t) else t[k]
                for k in range(0, len(t), 2)
            ]
            for t in self.tables
        ]

    def pooled(self, windows: np.ndarray, pair_tables: list[list[np.ndarray]]) -> np.ndarray:
        """The strongest responses only, with places first so that whole rows are added and compared."""
        single = np.ascontiguousarray(windows.T).astype(np.intp)
        pairs = (single[:-1] << 8) | single[1:]
        out = []
        for table, parts in zip(self.tables, pair_tables):
            count, total = WINDOW - len(table) + 1, None
            for k, part in enumerate(parts):
                codes = pairs if len(part) > 256 else single
                own = part.take(codes[2 * k : 2 * k + count], axis=0, mode="clip")
                total = own if total is None else np.add(total, own, out=total)
            out.append(total.max(0))
        return np.concatenate(out, 1) + self.bias

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.weights + self.offset
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)


def windows_of(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, and the number of windows of each text.

    The last window of a text is filled up with zero bytes.
    """
    counts = -(-np.diff(offsets) // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    out, low = np.zeros(int(first[-1]) * WINDOW, np.uint8), LOWER[raw]
    for to, a, b in zip((first[:-1] * WINDOW).tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        out[to : to + b - a] = low[a:b]
    return out.reshape(-1, WINDOW), counts


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Fit the network by Adam steps on batches of windows; ``labels`` index ``languages``."""
    rng = np.random.default_rng(seed)
    tables = [rng.normal(0, 0.3 / np.sqrt(w), (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    size = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        languages,
        tables,
        np.zeros(size, np.float32),
        rng.normal(0, 0.3, (size, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    values = [*net.tables, net.bias, net.weights, net.offset]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    batch, step = 64, 0
    epochs = max(epochs, -(-600 * batch // max(1, len(windows))))  # small sets take as many steps as large ones
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // batch)):
            own, step = windows[at], step + 1
            pooled, places = net.responses(own)
            error = net.scores(pooled)
            error[np.arange(len(at)), labels[at]] -= 1
            error /= len(at)
            back = (error @ net.weights.T) * (pooled > 0)
            slopes = []
            for n, table in enumerate(net.tables):
                slope, part = np.zeros_like(table), slice(n * FILTERS, (n + 1) * FILTERS)
                for k in range(len(table)):
                    seen = np.take_along_axis(own, places[:, part] + k, 1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)), back[:, part])
                slopes.append(slope)
            slopes += [back.sum(0), np.maximum(pooled, 0).T @ error, error.sum(0)]
            for v, g, a, b in zip(values, slopes, first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                v -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return net


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", most: int = 12_000) -> ByteNetwork | None:
    """Train on a bounded sample of labelled documents.

    At most ``most`` documents are used, those with the smallest hashes, and
    of each one window at a place that its hash chooses.  Rows without a
    language or without text are left out.  None if no row is left.
    """
    whole, place = F.col("text"), F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1)
    rows = (
        labelled.select(F.col(quoted(text)).cast("string").alias("text"), F.col(quoted(lang)).cast("string").alias("lang"))
        .where("text <> '' AND lang IS NOT NULL")
        .select(F.xxhash64("text", "lang").alias("order"), F.substring(whole, (place + 1).cast("int"), F.lit(WINDOW)).alias("part"), "lang")
        .orderBy("order", "lang")
        .limit(most)
        .toArrow()
    )
    if not rows.num_rows:
        return None
    languages = sorted(set(rows["lang"].to_pylist()))
    raw, offsets = text_bytes(rows["part"])
    windows, counts = windows_of(raw, offsets)
    first = np.cumsum(counts) - counts
    return train(windows[first], np.searchsorted(languages, rows["lang"].to_pylist()), languages)


def identify(docs: DataFrame, network: ByteNetwork | None, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The language of each whole text.

    Returns ``row`` (the columns in ``keep``) and ``found``: ``lang`` and its
    ``score`` from 0 to 1.  A text that is null or holds no letter of any
    script is ``und`` with score 0, and so is every text if there is no
    network because nothing was labelled.
    """

    tables: list = []

    def apply(texts):
        raw, offsets = text_bytes(texts)
        if network is None:
            return [{"lang": UNKNOWN, "score": 0.0}] * (len(offsets) - 1)
        if not tables:
            tables.extend(network.pair_tables())
        windows, counts = windows_of(raw, offsets)
        chances = np.zeros((len(windows) + 1, len(network.languages)))
        for a in range(0, len(windows), _CHUNK):
            own = windows[a : a + _CHUNK]
            chances[a : a + len(own)] = np.log(network.scores(network.pooled(own, tables)) + 1e-6)
        sums = np.concatenate([np.zeros((1, chances.shape[1])), np.cumsum(chances[:-1], 0)])
        last = np.cumsum(counts)
        mean = (sums[last] - sums[last - counts]) / np.maximum(counts, 1)[:, None]
        mean = np.exp(mean - mean.max(1, keepdims=True))
        mean /= mean.sum(1, keepdims=True)
        letters = has_letter(texts, raw, offsets)
        best = mean.argmax(1)
        return [
            {"lang": network.languages[b] if ok else UNKNOWN, "score": float(m[b]) if ok else 0.0}
            for ok, b, m in zip(letters.tolist(), best.tolist(), mean)
        ]

    return annotate(docs, text, keep, RESULT, apply)


def has_letter(texts, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    ascii_letter = (LOWER[raw] >= 97) & (LOWER[raw] <= 122)
    seen = np.concatenate([[0], np.cumsum(ascii_letter)])
    out = seen[offsets[1:]] > seen[offsets[:-1]]
    for i in np.flatnonzero(~out).tolist():
        out[i] = any(map(str.isalpha, texts[i].as_py() or ""))
    return out
