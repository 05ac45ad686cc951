"""Collocations against counting every phrase in loops."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from ledgerlens.llm import collocations as C
from ledgerlens.llm import corpus_jobs

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def _expected(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        within = {q[i:j] for q in frequent for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and frequent[q] >= f[q[i:j]]}
        rows = []
        for p, a in frequent.items():
            if p not in within:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def _rows(df):
    return sorted(tuple(r[c] for c in COLUMNS) for r in df.collect())


def test_index_finds_every_phrase():
    r = np.random.default_rng(1)
    for _ in range(200):
        s = r.integers(0, r.choice([2, 4, 9]), r.choice([1, 3, 30, 300]))
        want = Counter(tuple(s[i : i + n].tolist()) for n in range(2, 6) for i in range(len(s) - n + 1) if s[i : i + n].all())
        got = [(tuple(p), n) for phrase, count in C.phrases(s) for p, n in zip(phrase.tolist(), count.tolist())]
        assert len(dict(got)) == len(got) and dict(got) == want


def test_shards_send_one_window_a_word_and_groups_return_frequent_phrases(monkeypatch):
    monkeypatch.setattr(C, "BUSY", 150)
    r = np.random.default_rng(2)
    texts = [np.minimum(r.geometric(0.2, 400), 30) * (r.random(400) > 0.1) for _ in range(6)]
    f = np.bincount(np.concatenate(texts), minlength=31)
    assert (f[1:] >= 150).sum() > 2
    words = lambda t: np.unique(t[t > 0])
    found = lambda t: pa.table({"number": pa.array(words(t), pa.int32()), "id": pa.array(words(t) * 1000, pa.int32()), "f": f[words(t)]})
    dealt = pa.concat_tables([C._dealt(pa.table({"numbers": [C._packed(t)]}), found(t), 7) for t in texts])
    pairs_of_busy = 6 * int((f[1:] >= 150).sum()) ** 2
    assert sum(dealt["size"].to_pylist()) <= sum(int((t > 0).sum()) for t in texts) + pairs_of_busy
    got = []
    for group in set(dealt["group"].to_pylist()):
        for *words, a in zip(*C._counted(dealt.filter(pa.compute.equal(dealt["group"], group)), 5).to_pydict().values()):
            got.append((tuple(w // 1000 for w in words if w), a))
    want = Counter(tuple(t[i : i + n].tolist()) for t in texts for n in range(2, 6) for i in range(len(t) - n + 1) if t[i : i + n].all())
    assert sorted(got) == sorted((p, a) for p, a in want.items() if a >= 5)


def test_small_and_odd_texts(spark, monkeypatch):
    r = random.Random(4)
    words = ["new", "York", "CITY", "été", "of", "the", "x" * 200, "und", "a-b"]
    text = lambda n: "".join(r.choice(words) + r.choice([" ", " ", " ", "\t ", ", ", "\n"]) for _ in range(n))
    docs = [(r.choice(["en", "fr", None, "und"]), text(r.choice([0, 1, 5, 80]))) for _ in range(300)]
    docs += [("en", None), ("de", "only once"), ("en", " ,.;"), ("en", text(20_000)), *docs[:5] * 3]
    df = spark.createDataFrame([(lang, t, 1) for lang, t in docs], "lang string, text string, word int").repartition(5)
    assert _rows(C.collocations(df, least=6, top=40)) == _expected(docs, 6, 40)


def test_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_whole_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    got = _rows(corpus_jobs.phrase_collocations(spark, folder))
    assert got and got == _expected(docs, 100, 2000)
