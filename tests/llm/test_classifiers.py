"""The two classifiers on invented texts that they were not fitted on."""

import random

import numpy as np

from revpulse.llm.common import labelled_sample
from revpulse.llm.quality_net import fit_quality_net
from revpulse.llm.toxicity import fit_toxicity, maximal_segments

from .samples import prose


def _texts(seed: int, spoil) -> tuple[list[bytes], np.ndarray]:
    rng = random.Random(seed)
    texts, labels = [], []
    for k in range(240):
        text = prose(rng, rng.randint(20, 200))
        labels.append(k % 3 == 0)
        texts.append((spoil(rng, text) if labels[-1] else text).encode())
    return texts, np.array(labels, dtype=np.float32)


def _junk(rng: random.Random, text: str) -> str:
    return text.replace(" ", "%% ") if rng.random() < 0.5 else text + (" " + text.split()[0]) * 30


def _insult(rng: random.Random, text: str) -> str:
    words = text.split()
    at = rng.randrange(len(words))
    return " ".join([*words[:at], "foul", "vilest", "foul", *words[at:]])


def test_quality_net_separates_held_out_texts():
    texts, junk = _texts(1, _junk)
    held, held_junk = _texts(2, _junk)
    scores = fit_quality_net(texts, 1 - junk).scores([*held, b""])
    assert ((scores[:-1] < 0.5) == (held_junk == 1)).mean() > 0.95
    assert 0 <= scores.min() and scores.max() <= 1


def test_quality_net_reads_whole_texts_in_any_batch():
    texts, junk = _texts(1, _junk)
    net = fit_quality_net(texts, 1 - junk, epochs=3)
    clean = b"a calm line of text " * 40_000
    batch = [b"", clean, clean + b"%% %% %%", texts[1]]
    alone = np.array([net.scores([t])[0] for t in batch])
    assert np.allclose(net.scores(batch), alone, atol=1e-6)
    assert alone[1] != alone[2]


def test_toxicity_separates_held_out_texts():
    texts, toxic = _texts(3, _insult)
    held, held_toxic = _texts(4, _insult)
    model = fit_toxicity(texts, toxic)
    scores = np.array([model.probability(model.evidence(*model.segments(t))) for t in held])
    assert ((scores >= 0.5) == (held_toxic == 1)).mean() > 0.97


def _best_first(scores: np.ndarray, at: int = 0) -> list[tuple[int, int]]:
    """Maximal segments by their definition: the best one, then those of what lies beside it."""
    if not len(scores) or scores.max() <= 0:
        return []
    sums = {(a, b): round(scores[a:b].sum(), 9) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)}
    a, b = max(sums, key=lambda ab: (sums[ab], ab[0] - ab[1]))
    return [*_best_first(scores[:a], at), (at + a, at + b), *_best_first(scores[b:], at + b)]


def test_maximal_segments_follow_their_definition():
    rng = np.random.default_rng(1)
    for _ in range(200):
        scores = rng.normal(-0.3, 1, rng.integers(0, 14))
        assert [(a, b) for a, b, _ in maximal_segments(scores)] == _best_first(scores)


def test_labelled_sample_is_bounded(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2 if i else None) for i in range(50)], "doc_id bigint, toxic int")
    texts, found = labelled_sample(docs, labels, "toxic", rows=20)
    assert len(texts) == len(found) == 20 and b"text 0" not in texts
    assert all(int(t.split()[1]) % 2 == y for t, y in zip(texts, found, strict=True))
