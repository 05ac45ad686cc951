"""The ready-made corpus queries over whole tables, against plain loops."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from ledgerlens.llm import corpus_jobs
from ledgerlens.llm.decontaminate import drop_contaminated
from ledgerlens.session import written

SPLIT = re.compile(r"[^\x20\x09-\x0d]+")
LETTERS = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def corpus(request, spark):
    folder = request.getfixturevalue(request.param)
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    return folder, docs


def _rows(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_passages(spark, corpus):
    folder, docs = corpus
    words = {i: SPLIT.findall(t or "") for i, t in docs.items()}
    first = {}
    for i in sorted(docs):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    want = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        want[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    assert _rows(corpus_jobs.repeated_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == want


def test_near_duplicates(spark, corpus):
    folder, docs = corpus
    prints = {}
    for i, text in docs.items():
        w = SPLIT.findall(lower(text))
        shingles = [" ".join(w[k : k + 4]) for k in range(max(1, len(w) - 3))] if w else []
        h = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        set_ = ((h[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).sum(axis=0) if len(h) else np.zeros(64)
        prints[i] = sum(1 << b for b in range(64) if 2 * set_[b] > len(h))
    ids = sorted(docs)
    every = np.array([prints[i] for i in ids], np.uint64)
    component = {}
    for i, _ in enumerate(ids):
        if ids[i] not in component:  # ids rise, so the first to reach a document names it
            queue = [i]
            component[ids[i]] = ids[i]
            while queue:
                for j in np.flatnonzero(np.bitwise_count(every ^ every[queue.pop()]) <= 4).tolist():
                    if ids[j] not in component:
                        component[ids[j]] = ids[i]
                        queue.append(j)
    want = {i: (f"{prints[i]:016x}", component[i]) for i in ids}
    assert _rows(corpus_jobs.near_duplicates(spark, folder), "fingerprint", "component_id") == want


def test_benchmark_overlap(spark, corpus):
    folder, docs = corpus
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = LETTERS.findall(lower(r["text"]))
        for k in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[k : k + 10])].add(str(r["item_id"]))
    sizes = {len(w) for w in windows}
    want = {}
    for i, text in docs.items():
        w, hit, items = LETTERS.findall(lower(text)), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    items |= found
        want[i] = (len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert _rows(corpus_jobs.benchmark_overlap(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_token_counts(spark, corpus):
    from tokenizers import Tokenizer

    folder, docs = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in docs.items()}
    want = {i: (len((t or "").encode()), size[i], size[i] > 1024) for i, t in docs.items()}
    assert _rows(corpus_jobs.token_counts(spark, folder), "n_bytes", "n_tokens", "over_limit") == want


def test_form_statistics_and_base_rules(spark, corpus):
    folder, docs = corpus
    got = _rows(corpus_jobs.quality_rules(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, text in docs.items():
        w = SPLIT.findall(text or "")
        lines = Counter(line for line in (text or "").split("\n") if SPLIT.search(line))
        runs = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if runs[tuple(w[k : k + 5])] > 1 for j in range(5)}
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(lines.values()) - len(lines), len(repeated), failed)
        assert got[i][:6] == want and not (failed and got[i][6])


def test_pipeline_keeps_clean_documents_and_columns(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf_tiny)
        assert after.columns == docs.columns, name
        assert 0.5 * before.count() < after.count() <= before.count(), name
        before = written(after, "stage")
    out = corpus_pipeline.run(spark, sf_tiny)
    assert set(docs.columns) <= set(out.columns) and out.count() > 0


def test_a_column_named_like_a_working_one(spark):
    docs = spark.createDataFrame([("a", "one two three", 1, 2)], "doc_id string, text string, _row int, _row_row int")
    items = spark.createDataFrame([("i", "four five")], "item_id string, text string")
    assert drop_contaminated(docs, items).collect() == docs.collect()
