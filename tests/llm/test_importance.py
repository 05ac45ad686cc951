"""Importance sampling against a plain version in loops."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import corpus_jobs
from ledgerlens.llm.importance import importance_sample, span_crcs

WORD = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _expected(docs, target):
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    s = Counter(bucket(f) for _, t in docs for f in _features(t)[1])
    t = Counter(bucket(f) for x in target for f in _features(x)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1.0) * (S + 10000) / ((s[b] + 1.0) * (T + 10000))))
    rows, eligible = {}, []
    for doc_id, text in docs:
        words, features = _features(text)
        weight = sum(gain(bucket(f)) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(features), weight, score, None]
        if len(words) >= 20:
            eligible.append((-score, doc_id))
    for i, (_, doc_id) in enumerate(sorted(eligible)[: 25 * len(eligible) // 100]):
        rows[doc_id][3] = i + 1
    return {k: tuple(v) for k, v in rows.items()}


def _rows(df):
    return {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in df.collect()}


def test_hashes_of_spans_equal_zlib():
    r = random.Random(3)
    data = np.frombuffer(r.randbytes(40_000), np.uint8)
    for n in (2, 10, 400):
        cuts = np.sort(r.sample(range(len(data)), n))
        got = span_crcs(data, cuts[::2], cuts[1::2])
        assert got.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(cuts[::2], cuts[1::2])]


def test_small_and_odd_texts(spark):
    r = random.Random(5)
    vocabulary = ["alpha", "Beta", "gämma", "x" * 300, "7", "delta-epsilon", "Ünder_score"]
    docs = [(i, " ".join(r.choices(vocabulary, k=r.choice([0, 1, 19, 20, 60])))) for i in range(120)]
    docs += [(500, None), (501, ""), (502, "..."), (503, "w" * 100_000), (504, docs[3][1]), (505, "alpha " * 30_000)]
    target = ["beta gämma beta", None, "", "alpha beta"]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string")
    items = spark.createDataFrame([(t,) for t in target], "text string")
    assert _rows(importance_sample(table, items)) == _expected(docs, target)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert importance_sample(none, some).collect() == []
    assert _rows(importance_sample(some, none))[1][0] == 79


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_whole_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r[0] for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("text").collect()]
    assert _rows(corpus_jobs.benchmark_like_sample(spark, folder)) == _expected(docs, target)
