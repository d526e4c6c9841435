"""Operators whose results are exact, compared with plain loops over small invented tables."""

import os
import random
import zlib

import numpy as np
import xxhash
from tokenizers import Tokenizer

from revpulse.llm.components import connected_components
from revpulse.llm.decontaminate import benchmark_indexes, find_benchmark_passages
from revpulse.llm.licences import PHRASES, TEMPLATES, LicenceIndex
from revpulse.llm.line_templates import drop_boilerplate_lines
from revpulse.llm.packing import pack_documents
from revpulse.llm.repeated_passages import drop_repeated_passages
from revpulse.llm.simhash import _links, near_duplicates
from revpulse.llm.url_templates import judge_urls
from revpulse.llm.vector_search import nearest_neighbours

from .samples import WORD, lowered, prose

DOCS = "doc_id bigint, text string"


def _copied_texts(seed: int, count: int = 60) -> list[tuple[int, str]]:
    """Texts that share passages of many lengths, with whole copies and copies with one word changed."""
    rng = random.Random(seed)
    shared = prose(rng, 400)
    rows = []
    for k in range(count):
        text = prose(rng, rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(shared) - 130)
            text += rng.choice([". ", "\n", ""]) + shared[at : at + rng.randint(40, 130)] + " "
        if k % 5 == 4:
            words = rows[rng.randrange(k)][1].split(" ")
            words[rng.randrange(len(words))] = rng.choice(["changed", words[0]])
            text = " ".join(words)
        rows.append((k, text))
    return rows


def test_repeated_passages(spark):
    rows = [*_copied_texts(1), (90, "ab" * 300), (91, "ab" * 100), (92, "\0" * 120), (93, "\0" * 60)]
    found = {r["doc_id"]: r for r in drop_repeated_passages(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    first: dict[bytes, int] = {}
    for key, text in rows:
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], key) < key:
                gone[at : at + 50] = True
        assert bytes(found[key]["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes(), key
        assert sum(r["end"] - r["start"] for r in found[key]["removed"]) == gone.sum()


def test_benchmark_passages_in_one_or_several_blocks(spark):
    rng = random.Random(2)
    items = [(k, prose(rng, rng.choice([0, 3, 12, 25]))) for k in range(12)] + [(12, None)]
    rows = [(k, prose(rng, 20) + " - " + " ".join((items[k % 12][1]).split(" ")[: rng.randint(1, 20)]).title()) for k in range(40)]
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id bigint, text string")
    one, several = benchmark_indexes(benchmark), benchmark_indexes(benchmark, block_bytes=100)
    assert len(one) == 1 and len(several) > 2
    windows = {}
    for key, text in items:
        words = WORD.findall(lowered(text or ""))
        for at in range(max(0, len(words) - min(10, len(words))) + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(str(key))
    for indexes in (one, several):
        for r in find_benchmark_passages(docs, indexes).collect():
            text = dict(rows)[r["doc_id"]]
            words = WORD.findall(lowered(text))
            spots = [(at, w) for w in windows for at in range(len(words) - len(w) + 1) if tuple(words[at : at + len(w)]) == w]
            hit = {i for at, w in spots for i in range(at, at + len(w))}
            assert (r["n_words"], r["n_hit"]) == (len(words), len(hit))
            assert r["items"] == sorted({i for _, w in spots for i in windows[w]})
            ranges = [text.encode()[p["first_byte"] : p["end_byte"]].decode() for p in r["passages"]]
            assert sum(len(WORD.findall(lowered(t))) for t in ranges) == len(hit)


def test_packing_is_a_round_trip(spark):
    rng = random.Random(3)
    rows = [(k, prose(rng, rng.choice([0, 5, 300, 2500]))) for k in range(80)]
    pieces = pack_documents(spark.createDataFrame(rows, DOCS).repartition(2)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for key, text in rows:
        own = sorted((p for p in pieces if p["doc_id"] == key), key=lambda p: p["start"])
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert [i for p in own for i in p["input_ids"]] == ids
        for p in own:
            part = np.array(ids[p["start"] : p["start"] + p["length"]], dtype="<u4")
            assert (p["ids_crc32"], p["doc_tokens"]) == (zlib.crc32(part), len(ids))
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for spans in sequences.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert ends[-1] <= 1024 and [a for a, _ in sorted(spans)] == [0, *ends[:-1]]
    assert sum(p["length"] for p in pieces) > 0.95 * 1024 * len(sequences)


def test_simhash_components(spark):
    rows = [*_copied_texts(4), (100, "A b"), (101, "a  B"), (102, None), (103, "")]
    prints = {}
    for key, text in rows:
        words = [w for w in lowered(text or "").replace("\n", " ").split(" ") if w]
        runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {k: k for k in prints}
    for _ in root:
        for a in root:
            root[a] = min(root[b] for b in root if (prints[a] ^ prints[b]).bit_count() <= 4)
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in found} == {k: (prints[k], root[k]) for k in prints}


def test_large_cells_lose_no_link():
    rng = np.random.default_rng(6)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (300, 3)).astype(np.uint64), axis=1)
    bits = np.uint64(0x123456789ABCDEF0) ^ flips
    rows = np.stack([np.zeros(300, np.int64), bits.view(np.int64), np.arange(300)])
    links = _links(rows, 4)
    root = np.arange(300)
    for _ in range(20):
        for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist(), strict=True):
            root[a] = root[b] = min(root[a], root[b])
    near = np.bitwise_count(bits[:, None] ^ bits) <= 4
    assert all(root[a] == root[b] for a, b in np.argwhere(near)) and links.num_rows < 300


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(50, 60), (60, 50), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in found} == {k: 10 for k in range(10, 41)} | {50: 50, 60: 50}


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(600, 8)) * rng.uniform(0.5, 2, (600, 1))
    vectors[200:400] = vectors[0]  # copies, whose ties go to smaller ids
    rows = [(k, v.astype(np.float32).tolist()) for k, v in enumerate(vectors)]
    odd = [(600, None), (620, [0.0] * 8), (640, [float("nan")] * 8), (660, [None] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(table, "vec_id % 20 = 0", list_rows=60).collect()
    known = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    hits = 0
    for query in range(0, 600, 20):
        scores = (known * known[query]).sum(axis=1)
        order = [k for k in np.lexsort([np.arange(600), -scores]) if k != query][:20]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert np.allclose([r["score"] for r in own], scores[[r["vec_id"] for r in own]])
        hits += len(set(order) & {r["vec_id"] for r in own})
        if query % 200 == 0 and query < 400:
            assert [r["vec_id"] for r in own][:5] == order[:5]
    assert hits >= 0.95 * 600 and len(found) == 600


def test_neighbours_spread_over_many_lists(spark):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(6000, 64))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(table, "vec_id % 100 = 0", list_rows=50).collect()
    own = {q: {r["vec_id"] for r in found if r["query_id"] == q} for q in range(0, 6000, 100)}
    hits = sum(len(own[q] & set(np.argsort(-(vectors @ vectors[q]), kind="stable")[1:21].tolist())) for q in own)
    assert hits >= 0.95 * 20 * len(own)


def test_licence_phrases_and_notices():
    index, rng = LicenceIndex(), random.Random(9)
    words = [w.decode() for w in index.word_ids] + ["unrelated"]
    phrases = {tuple(k.split()): v for k, v in PHRASES.items()}
    for _ in range(1500):
        text = [rng.choice(words) for _ in range(rng.randint(0, 12))]
        at = rng.randint(0, len(text))
        text[at:at] = rng.choice([*PHRASES, *TEMPLATES]).split()
        expected = [(i, len(p), v) for p, v in phrases.items() for i in range(len(text)) if tuple(text[i : i + len(p)]) == p]
        count, found, _ = index.scan(" ".join(text).encode())
        assert count == len(text) and sorted(found) == sorted(expected)
    for template, label in TEMPLATES.items():
        assert label in {n[2] for n in index.scan(f"See: {template.upper()}!".encode())[2]}
    assert index.scan(b"the work is licensed to the public and free of charge")[1:] == ([], [])


def test_boilerplate_lines_are_dropped_everywhere(spark):
    rng = random.Random(10)
    rows = []
    for k in range(30):
        lines = [prose(rng, 12) for _ in range(4)]
        lines.insert(rng.randint(0, 4), f"Page {k} of {k + 7}")
        rows.append((k, "\n".join(lines)))
    story = "\n".join(prose(rng, 12) for _ in range(5))
    rows += [(k, story) for k in range(100, 120)]  # whole copies aren't boilerplate
    found = {r["doc_id"]: r for r in drop_boilerplate_lines(spark.createDataFrame(rows, DOCS), count_col="n").collect()}
    for key, text in rows:
        assert found[key]["text"] == "\n".join(x for x in text.split("\n") if not x.startswith("Page "))
        assert found[key]["n"] == (key < 100)


def test_boilerplate_in_copies_and_blocks(spark):
    rng = random.Random(12)
    block = ["Share this page with friends", "", "All rights are reserved here", "", "Contact us for more details"]
    rows = [(k, "\n".join([prose(rng, 12) for _ in range(8)] + block)) for k in range(20)]
    story = [prose(rng, 12) for _ in range(9)] + block
    rows += [(k, "\n".join(story)) for k in range(100, 160)]
    for k in range(200, 240):  # near copies, each with another line rewritten
        lines = list(story)
        lines[k % 9] = prose(rng, 12)
        rows.append((k, "\n".join(lines)))
    found = {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect()}
    for key, text in rows:
        assert found[key] == "\n".join(x for x in text.split("\n") if x not in block or not x)


def test_short_boilerplate_lines(spark):
    rng = random.Random(13)
    rows = []
    for k in range(40):
        short = ["Read more", "版权所有不得转载", "", *(["Thank you"] if k < 10 else [])]  # ten documents are too few
        rows.append((k, "\n".join([prose(rng, 12) for _ in range(6)] + short)))
    found = {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect()}
    for key, text in rows:
        assert found[key] == "\n".join(x for x in text.split("\n") if x not in ("Read more", "版权所有不得转载"))


def test_rows_of_tables_stay(spark):
    rng = random.Random(14)
    rows = []
    for k in range(12):
        table = [f"{rng.randint(1, 10**6)} {rng.randint(1, 10**6)} {n}" for n in range(6)]
        rows.append((k, "\n".join([prose(rng, 12) for _ in range(8)] + table)))
    rows.append((50, "\n".join(f"Sample {n} weighs {n * n} grams\n{prose(rng, 12)}" for n in range(9))))
    found = {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == dict(rows)


def test_url_rules_and_templates(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("shop.org", "/old/", "block")]
    cases = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/1#en": ("example.net", "/de/1", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://example.net?en": ("example.net", "", None, "allow"),
        "https://a.internet/x": ("a.internet", "/x", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = list(enumerate(cases))
    found = judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), rules).collect()
    assert {cases_key: tuple(r)[1:5] for r in found for cases_key in [dict(rows)[r["page_id"]]]} == cases


def test_templates_extend_labels_to_rare_neighbours(spark):
    urls = [f"http://shop.org/old/{k}" for k in range(300)] + [f"http://shop.org/tmp{k}/1" for k in range(3)]
    rules = [("shop.org", f"/old/{k}", "block") for k in range(1, 10)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).collect()
    verdicts = {urls[r["page_id"]]: (r["rule"], r["verdict"]) for r in found}
    assert verdicts["http://shop.org/old/0"] == (None, "block")
