"""Toxic passages: maximal-scoring segments of a text over learned token scores.

Every word adds its log-odds of standing in a toxic document. Words add up to segments, and
one linear scan (Ruzzo and Tompa, 1999) finds all segments that no extension and no cut
improves. How high the best segment of a harmless text rises by chance follows an
extreme-value law in the text's length, so each segment's score is judged against the length
of its document, and a long text isn't called toxic for one unlucky word.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from .common import labelled_sample, map_texts, words

STEMS = range(4, 13)  # bytes of a word's beginning that count as tokens of their own
MEMO = 200_000  # word scores kept at a time in each worker


@dataclass
class ToxicityModel:
    """Token scores, the extreme-value law of clean texts, and the final logistic curve."""

    scores: dict[bytes, float]
    unknown: float
    rate: float = 1.0  # lambda: decay of the tail of clean segment scores
    scale: float = 1.0  # K: clean segments a word starts
    slope: float = 1.0
    offset: float = 0.0
    memo: dict[bytes, float] = field(default_factory=dict, repr=False)

    def word_score(self, word: bytes) -> float:
        """The score of the longest known token that the word begins with, or of the whole word."""
        score = self.scores.get(word + b" ")
        for n in reversed(STEMS):
            if score is not None:
                break
            if n <= len(word):
                score = self.scores.get(word[:n])
        if len(self.memo) >= MEMO:
            self.memo.clear()
        self.memo[word] = score = self.unknown if score is None else score
        return score

    def segments(self, text: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        """The text's word count and its maximal segments as (first word, word after, score)."""
        found = words(text)
        get, own = self.memo.get, self.word_score
        scores = np.array([own(w) if (s := get(w)) is None else s for w in found])
        return len(found), maximal_segments(scores)

    def tail(self, score: float, length: int) -> float:
        """-log of the number of segments this good that a clean text of this length has by chance."""
        return self.rate * score - math.log(self.scale * max(length, 1))

    def evidence(self, length: int, segments: list[tuple[int, int, float]]) -> float:
        """All significant segments together; 0 or less where none stands out from chance."""
        tails = [self.tail(s, length) for _, _, s in segments]
        over = sum(t for t in tails if t > 0)
        return over if over > 0 else max(tails, default=-5.0)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * evidence + self.offset))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence, left to right, in linear time.

    Only positive scores can begin or end a segment, so the scan visits those and takes what
    lies between from running sums.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[list] = []  # [first, end, sum before first, sum at end, index of the last kept with a lower left sum]
    for at in np.flatnonzero(scores > 0).tolist():
        now = [at, at + 1, total[at], total[at + 1], -1]
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= now[2]:
                j = kept[j][4]
            now[4] = j
            if j < 0 or kept[j][3] >= now[3]:
                kept.append(now)
                break
            now = [kept[j][0], now[1], kept[j][2], now[3], -1]
            del kept[j:]
    return [(a, b, float(right - left)) for a, b, left, right, _ in kept]


def fit_toxicity(texts: list[bytes], labels: np.ndarray, prior: float = 4.0, drift: float = 1.0) -> ToxicityModel:
    """Learn token scores, then the extreme-value law and the logistic curve on the same texts.

    A token is a whole word or a word's beginning. Its rate among toxic texts has a Dirichlet
    prior of ``prior`` texts at the rate of the next shorter token, so that rare words lean on
    what is known of their stem. ``drift`` is taken from every score, which makes an ordinary
    word's score negative and keeps segments short.
    """
    toxic, seen = Counter(), Counter()
    for text, label in zip(texts, labels, strict=True):
        tokens = {t for w in set(words(text)) for t in _tokens(w)}
        seen.update(tokens)
        if label:
            toxic.update(tokens)
    base = (float(labels.sum()) + 0.5) / (len(labels) + 1)
    odds = math.log(base / (1 - base))
    rates: dict[bytes, float] = {}
    for token in sorted((t for t, n in seen.items() if n > 1), key=len):
        parent = next((rates[token[:n]] for n in range(len(token) - 1, STEMS[0] - 1, -1) if token[:n] in rates), base)
        rate = (toxic[token] + prior * parent) / (seen[token] + prior)
        if abs(rate - parent) > 0.2 * parent:  # else the shorter token says as much
            rates[token] = rate
    scores = {t: math.log(r / (1 - r)) - odds - drift for t, r in rates.items()}
    model = ToxicityModel(scores, -drift)
    if not 0 < labels.sum() < len(labels):
        model.slope, model.offset = 0.0, odds
        return model
    found = [model.segments(t) for t in texts]
    clean = [(n, max((s for *_, s in segs), default=0.0)) for (n, segs), y in zip(found, labels, strict=True) if not y and n]
    model.rate, model.scale = _gumbel(*np.array(clean).T) if clean else (1.0, 1.0)
    evidence = np.array([model.evidence(*f) for f in found])
    model.slope, model.offset = _logistic(evidence, labels)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1) and the significant toxic passages of every document.

    ``passages`` holds each passage's first word, word count and evidence, in text order; words
    count from 0. NULL and empty texts have no passages and the lowest score; repeated rows are
    scored each; an empty table gives no rows.
    """

    def score(texts: list[bytes]) -> list:
        rows = [model.segments(t) for t in texts]
        return [
            [model.probability(model.evidence(n, segs)) for n, segs in rows],
            [
                [{"first": a, "words": b - a, "evidence": t} for a, b, s in segs if (t := model.tail(s, n)) > 0]
                for n, segs in rows
            ],
        ]

    fields = "score double, passages array<struct<first: bigint, words: bigint, evidence: double>>"
    return map_texts(docs, id_col, text_col, fields, score)


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 3000) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents (see ``labelled_sample``)."""
    return fit_toxicity(*labelled_sample(docs, labels, "toxic", rows=rows))


def _tokens(word: bytes) -> list[bytes]:
    return [word + b" ", *(word[:n] for n in STEMS if n <= len(word))]


def _gumbel(lengths: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """Lambda and K of the law P(best < s) = exp(-K n exp(-lambda s)), from quartiles.

    Quartiles ignore the few texts with a wrong label, whose scores lie far out.
    """
    rate = 1.0
    for _ in range(20):
        low, high = np.quantile(best - np.log(lengths) / rate, [0.25, 0.75])
        rate = 0.5 * rate + 0.5 * min(10.0, 1.5725 / max(float(high - low), 0.05))
    middle = float(np.median(rate * best - np.log(lengths)))
    return rate, math.exp(middle - 0.3665)


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic fit by Newton's method, with a weak pull towards 0."""
    design = np.column_stack([np.clip(x, -10, 30), np.ones(len(x))])
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta += np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * beta)
    return float(beta[0]), float(beta[1])
