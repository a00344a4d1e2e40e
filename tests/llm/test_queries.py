"""The ready-made jobs, column by column, against plain versions over small tables."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mirrorline.llm import queries


@pytest.fixture(scope="module")
def texts():
    """Made-up documents by id: shared passages, license phrases, copies, a long, an empty and a null text."""
    pick = random.Random(9)
    words = [f"w{i}é" if i % 9 == 0 else f"w{i}" for i in range(500)]
    passage = " ".join(pick.choices(words, k=40))
    found = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(40)]
    found += [f"{found[0]} {passage}", f"{passage}\n{found[1]}", found[2], " ".join(pick.choices(words, k=3000)), "", None]
    found += ["Under the MIT-License, or under the mit license.", "Apache License, Version 2.0; CC BY-NC 4.0", "cc by", "é" * 40]
    return {i * 3: x for i, x in enumerate(found)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, x, "en", "src1", len(x or "")) for i, x in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(
        f"{path}/documents.parquet")
    return path


def covered(texts, units, size):
    """For each document, which units a window covers that also starts in a document with a smaller id."""
    first = {}
    parts = {i: units(x or "") for i, x in texts.items()}
    for i, own in parts.items():
        for j in range(len(own) - size + 1):
            first.setdefault(tuple(own[j:j + size]), i)
    for i, own in parts.items():
        gone = [False] * len(own)
        for j in range(len(own) - size + 1):
            if first[tuple(own[j:j + size])] < i:
                gone[j:j + size] = [True] * size
        yield i, own, gone


def test_repeated_byte_strings(spark, folder, texts):
    expected = []
    for i, own, gone in covered(texts, str.encode, 50):
        kept = bytes(b for b, g in zip(own, gone, strict=True) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        expected.append((i, len(own), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert sum(row[2] for row in expected) > 0
    found = queries.repeated_byte_strings(spark, folder)
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_repeated_passages(spark, folder, texts):
    expected = []
    for i, own, gone in covered(texts, lambda x: re.findall(r"[^\x20\x09-\x0D]+", x), 13):
        kept = " ".join(w for w, g in zip(own, gone, strict=True) if not g)
        expected.append((i, len(own), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = queries.repeated_passages(spark, folder)
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_packed_documents(spark, folder, texts):
    published = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids = np.array([*published.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i])
        assert [p[0] for p in own] == list(range(len(own))) and len(own) == -(-len(ids) // 2048)
        assert [p[1] for p in own] == [0, *np.cumsum([p[2] for p in own])[:-1]] and sum(p[2] for p in own) == len(ids)
        assert all(crc == zlib.crc32(ids[a:a + n].tobytes()) for _, a, n, crc in own)
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_license_notices(spark, folder, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = {r["doc_id"]: r for r in queries.license_notices(spark, folder).collect()}
    assert set(found) == set(texts)
    for i, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(j, label) for phrase, label in phrases.items() for j in range(len(words))
                  if words[j:j + len(phrase.split())] == phrase.split()]
        row, starts = found[i], [j for j, _ in places]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_similar_and_best_embeddings(spark, tmp_path):
    """Made-up vectors: repeated rows, a null, an empty, a zero, an infinite and a half-null one, and ties."""
    pick = np.random.default_rng(3)
    points = {i: pick.normal(size=6).round(1).tolist() for i in range(200)}
    points |= {7: points[20], 8: points[20], 200: None, 201: [], 202: [0.0] * 6, 203: [float("inf")] * 6, 204: [None] + [1.0] * 5}
    rows = [*points.items(), (40, points[40]), (11, points[11])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    usable = [(i, np.array(v)) for i, v in rows if i < 200]
    exact, near = [], set()
    for q in range(0, 200, 20):
        whole = sorted((-int(np.floor(64 * v) @ np.floor(64 * np.array(points[q]))), i)
                       for i, v in [*usable, (202, np.zeros(6))] if i != q)
        exact += [(q, r + 1, i, -s) for r, (s, i) in enumerate(whole[:20])]
        near |= {(q, i) for _, i in sorted((-float(v @ points[q]), i) for i, v in usable if i != q)[:20]}
    best = queries.best_embeddings(spark, str(tmp_path))
    assert best.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(tuple(r) for r in best.collect()) == exact
    found = queries.similar_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == 200 and len({(r["query_id"], r["vec_id"]) for r in found} & near) >= 0.9 * len(near)
    assert all(abs(r["score"] - np.array(points[r["vec_id"]]) @ points[r["query_id"]]) < 1e-9 for r in found)
