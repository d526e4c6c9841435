"""Fingerprints against the plain definition of winnowing, and their guarantee."""

import random

import numpy as np

from revpulse.llm.winnowing import GUARANTEE, NOISE, _run_hashes, compare_versions, fingerprint_documents, likeness, winnow

from .samples import odd_documents, prose


def plain_winnow(text: str) -> list[tuple[int, int]]:
    """The rightmost smallest hash of each window, by comparing all of them."""
    chars = np.array([ord(c) for c in text], np.uint64)
    length = min(NOISE, len(chars))
    hashes = [int(_run_hashes(chars[i : i + length], length)[0]) for i in range(len(chars) - length + 1)] if length else []
    window = min(GUARANTEE - NOISE + 1, len(hashes))
    kept = {min((hashes[j], -j) for j in range(i, i + window)) for i in range(len(hashes) - window + 1)} if window else set()
    return sorted((-place, value) for value, place in kept)


def test_equals_definition():
    rng = random.Random(3)
    for text in ["", "a", "é" * 15, "ab" * 40, "a" * 60, prose(rng, 80), "x🙂" * 30, prose(rng, 3), "a" * 16, "a" * 17]:
        hashes, positions = winnow(text.encode())
        assert list(zip(positions.tolist(), hashes.tolist())) == plain_winnow(text)


def test_long_shared_passages_are_found():
    rng = random.Random(4)
    for _ in range(50):
        passage = "".join(rng.choices("abcdefgh ", k=GUARANTEE))
        a, b = (prose(rng, 30) + passage + prose(rng, 30) for _ in range(2))
        assert likeness(winnow(a.encode())[0], winnow(b.encode())[0]) > 0


def test_likeness():
    texts = [prose(random.Random(i), 400).encode() for i in range(2)]
    a, b = (winnow(t)[0] for t in texts)
    assert likeness(a, a) == 1 and likeness(a, b) < 0.05 and likeness(a[:0], a[:0]) == 1 and likeness(a, a[:0]) == 0
    half = winnow(texts[0][: len(texts[0]) // 2])[0]
    assert 0.4 < likeness(a, half) < 0.6


def test_odd_documents(spark):
    docs = odd_documents(spark)
    found = fingerprint_documents(docs).collect()
    assert len(found) == docs.count()
    by_id = {r["doc_id"]: r["fingerprint"] for r in found}
    assert by_id[1] == by_id[2] == [] and by_id[3] == by_id[4] == by_id[None]
    assert fingerprint_documents(docs.limit(0)).count() == 0
    versions = compare_versions(docs.withColumn("found", docs["text"]), "text", ["found", "id"]).collect()
    assert len(versions) == docs.count()
    for r in versions:
        assert r["fingerprint"] == r["found_fingerprint"] and r["found_likeness"] == 1 and r["id_likeness"] == 0
    assert compare_versions(docs.limit(0), "text", ["id"]).count() == 0
