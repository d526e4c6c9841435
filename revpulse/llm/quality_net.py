"""Document quality from raw bytes: a small convolutional network in numpy.

The text is cut into overlapping chunks of eight bytes, one every four bytes, from its first
byte to its last. Every learned filter scores every chunk, keeps its highest score in the
document, and a logistic unit combines these maxima into one probability. One more filter has
no weights to learn: it compares the text with itself a few bytes back and fires on a stretch
that repeats one short word again and again, which no fixed byte pattern describes. The network
needs no tokenizer and no language, and a document of any length costs time in proportion
to its bytes and a fixed amount of memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .common import labelled_sample, map_texts

STRIDE = 4
WIDTH = 8
LAGS = range(2, 26)  # distances in bytes at which a repeated word is looked for
BLOCK = 1 << 16  # chunks scored at a time, which bounds memory for long documents


@dataclass
class QualityNet:
    """``filters[j, b]`` is what byte value ``b`` at place ``j`` of a chunk adds to each filter."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text; an empty text is one chunk of zero bytes."""
        rows, starts = _aligned(texts)
        best = np.full((len(texts), self.filters.shape[2]), -np.inf, dtype=np.float32)
        for low in range(0, len(rows) - 1, BLOCK):
            high = min(low + BLOCK, len(rows) - 1)
            first = np.searchsorted(starts, low, "right") - 1
            last = np.searchsorted(starts, high, "left")
            reply = self._respond(rows[low : high + 1])
            ends = starts[first + 1 : last + 1] - 1 - low
            reply[ends[ends < len(reply)]] = -np.inf  # a chunk that would reach into the next text
            found = np.maximum.reduceat(reply, np.maximum(starts[first:last] - low, 0), axis=0)
            np.maximum(best[first:last], found, out=best[first:last])
        active = np.column_stack([np.tanh(best), _repeats(rows, starts)])
        return _sigmoid(active @ self.weights + self.bias)

    def _respond(self, rows: np.ndarray) -> np.ndarray:
        """Each filter's score for the chunk that starts at each row and ends with the next."""
        total = self.filters[0][rows[:-1, 0]]
        for j in range(1, WIDTH):
            total += self.filters[j][rows[:-1, j] if j < STRIDE else rows[1:, j - STRIDE]]
        return total


def fit_quality_net(
    texts: list[bytes], labels: np.ndarray, filters: int = 16, epochs: int = 10, batch: int = 32, rate: float = 0.02
) -> QualityNet:
    """Fit by gradient descent (Adam) on the mean log loss, both classes weighted alike.

    Only the chunk that wins a filter's maximum passes a gradient back, so a step costs little
    more than scoring. With no texts, or labels of one kind, the net returns their rate.
    """
    rng = np.random.default_rng(7)
    net = QualityNet(
        rng.normal(0, 0.15, (WIDTH, 256, filters)).astype(np.float32),
        rng.normal(0, 0.5, filters + 1).astype(np.float32),
        0.0,
    )
    rate_of_ones = float(labels.mean()) if len(labels) else 0.5
    if not 0 < rate_of_ones < 1:
        net.weights[:] = 0
        net.bias = 4.0 * (rate_of_ones - 0.5)
        return net
    parts = [_aligned([t])[0] for t in texts]
    repeats = np.array([_repeats(rows, np.zeros(1, np.int64))[0] for rows in parts])
    importance = np.where(labels == 1, 0.5 / rate_of_ones, 0.5 / (1 - rate_of_ones))
    params = [net.filters, net.weights, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            step += 1
            grads = [np.zeros_like(p) for p in params]
            for d in order[at : at + batch]:
                seen = _crop(parts[d], rng)
                reply = net._respond(seen)
                top = reply.argmax(axis=0)
                active = np.append(np.tanh(reply[top, np.arange(filters)]), repeats[d])
                error = (_sigmoid(active @ params[1] + params[2][0]) - labels[d]) * importance[d] / batch
                back = (error * params[1] * (1 - active**2))[:-1]
                for j in range(WIDTH):
                    values = seen[top, j] if j < STRIDE else seen[top + 1, j - STRIDE]
                    grads[0][j, values, np.arange(filters)] += back
                grads[1] += error * active
                grads[2] += error
            for p, g, (m, v) in zip(params, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    net.bias = float(params[2][0])
    return net


def score_quality(docs: DataFrame, net: QualityNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1, higher is better) for every document, from its whole text.

    NULL and empty texts get the score of an empty text; repeated rows are scored each; an
    empty table gives no rows.
    """
    return map_texts(docs, id_col, text_col, "score double", lambda texts: [net.scores(texts).astype(float)])


def keep_good_documents(docs: DataFrame, net: QualityNet, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores ``threshold`` or more."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(place).to_pylist()]
            yield batch.filter(pa.array(net.scores(texts) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def train_quality_net(docs: DataFrame, labels: DataFrame, rows: int = 3000) -> QualityNet:
    """Fit on at most ``rows`` labelled documents (see ``labelled_sample``)."""
    return fit_quality_net(*labelled_sample(docs, labels, "quality", rows=rows))


def _aligned(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes as rows of ``STRIDE``, each text starting a row, and each text's first row.

    Texts are padded with zero bytes to whole chunks, so no chunk holds bytes of two texts.
    """
    pieces, starts, at = [], np.empty(len(texts), dtype=np.int64), 0
    for i, text in enumerate(texts):
        starts[i] = at
        padded = (len(text) // STRIDE + 2) * STRIDE
        pieces += [text, bytes(padded - len(text))]
        at += padded // STRIDE
    return np.frombuffer(b"".join(pieces), dtype=np.uint8).reshape(-1, STRIDE), starts


def _repeats(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """4 for each text with 32 bytes or more that equal those one short distance before, else 0.

    The value is above a learned filter's 1, so that a few passes suffice to weigh it.
    """
    found = np.zeros(len(starts), dtype=np.float32)
    flat = rows.reshape(-1)
    for low in range(0, len(flat), BLOCK * STRIDE):
        part = flat[low : low + BLOCK * STRIDE + 64]
        for lag in LAGS:
            same = part[lag:] == part[:-lag]
            eights = same[: len(same) // 8 * 8].view(np.uint64) == 0x0101010101010101
            if len(eights) > 3 and (at := np.flatnonzero(eights[:-3] & eights[1:-2] & eights[2:-1] & eights[3:])).size:
                found[np.searchsorted(starts, (low + at * 8) // STRIDE, "right") - 1] = 4
    return found


def _crop(rows: np.ndarray, rng: np.random.Generator, most: int = 2048) -> np.ndarray:
    """A random stretch of a long text for one training step; scoring always sees whole texts."""
    at = int(rng.integers(0, max(1, len(rows) - most)))
    return rows[at : at + most]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
