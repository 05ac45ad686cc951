"""The corpus operators on small tables with odd rows, against brute force."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import language, passages, quality, rules, tokens, toxicity
from ledgerlens.llm.decontaminate import benchmark_hits, drop_contaminated
from ledgerlens.llm.mixing import mixture, rake, sample_mixture
from ledgerlens.llm.pages import extract_main_text, main_text
from ledgerlens.llm.passages import passage_report, remove_repeated_passages
from ledgerlens.llm.simhash import Trees, _join_up, keep_one_of_each_group, linked_fingerprints, near_duplicate_groups
from ledgerlens.llm.textstats import COUNTS
from ledgerlens.llm.tokens import count_huge, count_tokens

# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, row string, n_words int, id string"
TOKENIZER = "byte_bpe_50k.json"


def sentence(rng, n, words="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()):
    return " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    shared, texts = sentence(rng, 20), [sentence(rng, rng.randrange(1, 80)) for _ in range(40)]
    texts += [texts[0], texts[0], f"{texts[1]} {shared}", f"{shared}\n\t{texts[2]}", None, "", " \n ", "é" * 50, "x" * 300_000, sentence(rng, 20_000)]
    out = [(i, t, "en" if i % 3 else None, "a" if i % 2 else None, "r", i, "id") for i, t in enumerate(texts)]
    return out + [out[5], (None, texts[3], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_match_brute_force(docs, none, rows, monkeypatch):
    order = lambda i: float("inf") if i is None else i
    first = {}
    for r in rows:
        w = split(r[1])
        for k in range(len(w) - 12):
            key = tuple(w[k : k + 13])
            first[key] = min(first.get(key, float("inf")), order(r[0]))
    want = []
    for r in rows:
        w = split(r[1])
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < order(r[0]) for j in range(13)}
        want.append((str(r[0]), len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]))
    got = [(str(r.doc_id), r.n_words, r.n_removed, split(r.kept_text)) for r in passage_report(docs).collect()]
    assert sorted(got) == sorted(want)
    # Many chunks of documents give the same.
    with monkeypatch.context() as m:
        m.setattr(passages, "CHUNK_BYTES", 1 << 15)
        small = [(str(r.doc_id), r.n_words, r.n_removed, split(r.kept_text)) for r in passage_report(docs).collect()]
    assert sorted(small) == sorted(want)
    kept = remove_repeated_passages(docs)
    assert kept.dtypes == docs.dtypes and kept.count() == sum(g == 0 or g < n for _, n, g, _ in want)
    assert passage_report(none).count() == 0


def test_merged_sketch_finds_all_windows_of_several_chunks():
    rng, cells = np.random.default_rng(5), 4 * passages.RANGE
    common = " ".join(map(str, rng.integers(0, 1 << 40, 500)))
    chunks = [pa.table({"text": [common + " " + " ".join(map(str, rng.integers(0, 1 << 40, 200_000)))], "chunk": [i]}) for i in range(3)]
    sketches = pa.concat_tables([passages._sketch(13, cells)(chunk) for chunk in chunks])
    parts = set(sketches["part"].to_pylist())
    assert parts == set(range(8))
    merged = pa.concat_tables([passages._merge(sketches.filter(pc.equal(sketches["part"], k))) for k in parts])
    for i, chunk in enumerate(chunks):
        own = merged.filter(pc.equal(merged["chunk"], i))
        windows = passages.Windows.of(chunk["text"], 13)
        found = passages.estimated_repeated(windows, cells, dict(zip(own["part"].to_pylist(), own["shared"].to_pylist())))
        assert set(range(488)) <= set(found.tolist()) and len(found) < 488 + 100


def test_rows_without_an_id_are_not_taken_for_each_other(spark):
    passage = " ".join(f"word{i}" for i in range(13))
    texts = [f"before it {passage} 14966", "short 61641"]  # alike in a 32-bit Murmur3 hash
    docs = spark.createDataFrame([(1, passage), *[(None, t) for t in texts]], "doc_id long, text string")
    assert docs.where("doc_id is null").select(F.hash("text")).distinct().count() == 1
    got = {(r.kept_text, r.n_removed) for r in passage_report(docs).collect()}
    assert got == {(passage, 0), ("before it 14966", 13), ("short 61641", 0)}


def test_near_copies_share_a_group(docs, none, rows):
    got = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs.where("doc_id is not null")).collect()}
    assert {(0, 0), (40, 0), (41, 0)} <= got
    assert len({c for i, c in got if i in (44, 45, 46)}) == 1
    kept = keep_one_of_each_group(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.dtypes == docs.dtypes and 0 in ids and 40 not in ids and None in ids
    assert near_duplicate_groups(none).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
def test_tree_links_connect_all_close_fingerprints(radius):
    rng = np.random.default_rng(radius)
    centre = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = np.unique(np.concatenate([centre[rng.integers(0, 12)] ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for a, b in rng.integers(0, 63, (400, 2))], axis=None))
    trees = Trees(np.zeros(len(prints), np.int64), prints)
    label = _join_up(len(prints), trees.links(radius))
    close = np.bitwise_count(trees.prints[:, None] ^ trees.prints[None]) <= radius
    want = np.arange(len(prints))
    for _ in range(len(prints)):
        now = np.where(close, want[None], len(prints)).min(axis=1)
        if (now == want).all():
            break
        want = now
    assert (label == want).all()


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    text = "The Quick brown fox jumps over"
    w = text.lower().split()
    h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]).encode(), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > 3)
    got = near_duplicate_groups(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert got.fingerprint % (1 << 64) == want


def test_benchmark_words_are_found(spark, docs, none, rows):
    items = [("a", rows[0][1]), ("b", "Ja, NEIN; vielleicht!"), ("b", "Ja, NEIN; vielleicht!"), ("c", None), ("d", " .,"), (None, rows[1][1])]
    bench = spark.createDataFrame(items, "item_id string, text string")
    extra = spark.createDataFrame([(900, "so ja nein vielleicht ja nein vielleicht", None, None, None, None, None)], SCHEMA)
    got = {r.doc_id: r for r in benchmark_hits(docs.where("doc_id is not null").union(extra), bench).collect()}
    assert (got[900].n_words, got[900].n_hit, got[900].spans, got[900].items) == (7, 6, [[1, 7]], ["b"])
    assert got[0].n_hit == got[0].n_words and got[0].items == ["a"]
    assert got[44].n_words == got[44].n_hit == 0
    kept = drop_contaminated(docs, bench)
    assert kept.dtypes == docs.dtypes and 0 not in [r.doc_id for r in kept.collect()]
    assert benchmark_hits(none, bench).count() == 0
    assert benchmark_hits(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_huge_texts_have_the_tokenizers_count(docs, none, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    n = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False))
    want = sorted((str(r[0]), len((r[1] or "").encode()), n(r[1])) for r in rows)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in count_tokens(docs, path).collect()) == want
    for text in ["word " * 3000, "x" * 5000 + "  yy\n" * 900, "é  　 z" * 2000, "don't <|endoftext|> 12,5 " * 500]:
        assert count_huge(text, tokenizer, chunk=700, overlap=16) == n(text)
    assert count_tokens(none, path).count() == 0


def test_long_texts_among_short_ones_are_counted_in_chunks(spark, monkeypatch):
    """What is above the limit goes by overlapping chunks, whatever shares its slice."""
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rng = random.Random(6)
    texts = [sentence(rng, 30), sentence(rng, 12_000), sentence(rng, 5), sentence(rng, 15_000), "", sentence(rng, 9)]
    whole = tokenizers.Tokenizer.from_file(path)
    want = [len(whole.encode(t, add_special_tokens=False)) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert [r["n_tokens"] for r in count_tokens(docs, path).orderBy("doc_id").collect()] == want
    met = []
    monkeypatch.setattr(tokens, "count_huge", lambda text, tokenizer: met.append(text) or 7)
    batch = pa.RecordBatch.from_pydict({"id": list(range(6)), "text": texts})
    found = next(tokens.counted([batch], whole))
    assert met == [texts[1], texts[3]] and found["n_tokens"].to_pylist() == [want[0], 7, want[2], 7, 0, want[5]]


def test_article_is_cut_from_the_page(spark):
    body = "".join(f"<p>Paragraph {i}, with&nbsp;some <b>bold</b> words, and\n more &amp; more.<br>End.</p>" for i in range(3))
    want = "\n".join(f"Paragraph {i}, with some bold words, and more & more. End." for i in range(3))
    noise = "<nav><a href=x>Menu</a></nav>", "<div class='cookie-notice'>We use, well, cookies, many, many.</div><script>'<p>no, no</p>'</script>", "<div id=comments><p>First, I say, first!</p></div><form>Name, mail<input></form>"
    for inside in (f"<article>{body}{noise[2]}</article>", f"<div class=no-sidebar>{body}</div>", f"<main><section>{body}</section></main>"):
        assert main_text(f"<html><body>{noise[0]}{noise[1]}{inside}{noise[2]}<footer>Foot, er</footer></body>") == want
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<p>a<p>b", "x"), (4, "a < b, c > d <", "x")], "page_id int, html string, row string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "row", "text"] and [r.text for r in got.orderBy("page_id").collect()] == ["", "", "a\nb", "a < b, c > d <"]


def test_names_that_only_contain_a_noise_word_keep_their_text():
    text = "<p>One, two, three, and some more words to read.</p>"
    links = "<ul><li><a href=a>Another page</a><li><a href=b>And one more</a></ul>"
    want = "One, two, three, and some more words to read."
    for page in (
        f"<article class='post category-social tag-search'>{text}</article>", f"<article class=social>{text}</article>",
        f"<div class='layout-right-sidebar'><article>{text}</article></div>", f"<div class='layout-right-sidebar'><div>{text}</div></div>",
    ):
        assert main_text(page) == want
    inside = f"<div class='post-header'><h2 id='side-effects'><a href=c>Side effects</a></h2></div>{text}<section id='related-work'><h3 class=notice>Related work</h3>{text * 4}</section>"
    noise = f"<div class='related-posts'>{links}</div><div class='social-share'>Share, please, now</div>"
    assert main_text(f"<article>{inside}{noise}</article>").split("\n") == ["Side effects", want, "Related work", *[want] * 4]


@pytest.mark.parametrize("name", "comment-section comments-area comment-list ad-slot ad-container cookie-bar newsletter-box site-footer page-header sidebar-left".split())
def test_elements_named_after_noise_and_a_place_go(name):
    noise = f'<div class="{name}"><p>This is not, in any way, a part of the article.</p></div>'
    for page in (f"<article><p>One, two, three.</p>{noise}</article>", f"<body><div><p>One, two, three.</p></div>{noise}</body>"):
        assert main_text(page) == "One, two, three."


def test_articles_beside_each_other_stay():
    page = '<main><article><p>One, two, three.</p></article><article class="post"><p>Four.</p></article><article class="comment"><p>First!</p></article><article><a href="/">Read this, too</a></article></main>'
    assert main_text(page) == "One, two, three.\nFour."


def test_link_lists_without_a_name_go():
    page = "<body><div><a href=1>Start</a> <a href=2>World</a> <p>or <a href=3>Sport</a></p></div>Before it.<div>" + "<p>One, two, three, and so on.</p>" * 5 + "</div></body>"
    assert main_text(page) == "Before it.\n" + "\n".join(["One, two, three, and so on."] * 5)


def test_odd_pages(spark):
    long = "<p>" + "word, " * 200_000 + "</p>"
    rows = [(1, None), (2, ""), (3, "<p>a</p>"), (3, "<p>a</p>"), (None, "<div><p>b"), (4, long), (5, "<" * 5000)]
    got = {(r["page_id"], r["text"]) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert {(1, ""), (2, ""), (3, "a"), (None, "b"), (4, ("word, " * 200_000).strip())} <= got
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_short_sections_stay_beside_a_long_one():
    words = lambda n: f"Part {n}, " + "with, some, more, words " * 20 + "end."
    section = lambda *parts: "<section>" + "".join(f"<p>{words(n)}</p>" for n in parts) + "</section>"
    want = "\n".join(words(n) for n in range(13))
    links = "<div><a href=a>Another page</a> <a href=b>And one more</a></div>"
    assert main_text(f"<div>{section(*range(10))}{section(10)}{section(11)}{section(12)}{links}</div>") == want
    assert main_text(f"<div><div>{section(*range(10))}</div><div>{section(10)}</div></div><div>{section(11)}{section(12)}</div>{links}") == want


def test_mixture_meets_its_margins(spark, docs, none):
    rng = random.Random(4)
    many = [(i, sentence(rng, 30), rng.choice(["en", "en", "en", "de"]), rng.choice("aaaaaab"), None, None, None) for i in range(1500)]
    got = mixture(spark.createDataFrame(many, SCHEMA)).toPandas()
    total = got.tokens.sum()
    weighted = (got.tokens * got.weight).groupby(got.topic).sum() / total
    assert np.allclose(weighted, 1 / 8, atol=2e-3)
    by_lang = got.groupby("lang").tokens.sum() ** 0.5
    assert np.allclose((got.tokens * got.weight).groupby(got.lang).sum() / total, by_lang / by_lang.sum(), atol=2e-3)
    assert abs((got.tokens * got.probability).sum() / total - 0.5) < 0.02
    assert abs(got[got.selected].tokens.sum() / total - 0.5) < 0.06
    assert sample_mixture(docs).dtypes == docs.dtypes
    assert mixture(none).count() == 0


def test_drawn_documents_meet_the_margins_of_a_skewed_corpus(spark):
    rng = random.Random(6)
    # One source has a third of the tokens and, but for a few documents, one vocabulary and language.
    narrow = [(i, sentence(rng, 30, ["omega", "sigma"]) if i % 20 else sentence(rng, 30), "en" if i % 50 else "de", "b", None, None, None) for i in range(2000)]
    wide = [(i, sentence(rng, 30), rng.choice(["en"] * 9 + ["de"]), "a", None, None, None) for i in range(2000, 6000)]
    docs = spark.createDataFrame(narrow + wide, SCHEMA)
    got = mixture(docs).toPandas()
    assert (got.copies > 1).any() and (got.selected == (got.copies > 0)).all()
    taken = got.tokens * got.copies
    assert abs(taken.sum() / got.tokens.sum() - 0.5) < 0.02
    for by in ("source", "lang", "topic"):
        target = got.groupby(by).tokens.sum() ** (0 if by == "topic" else 0.5)
        assert np.allclose(taken.groupby(got[by]).sum() / taken.sum(), target / target.sum(), atol=0.02)
    assert sample_mixture(docs).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"].to_dict() == got[got.selected].set_index("doc_id").copies.to_dict()


def test_raking_goes_on_while_it_helps_and_reports_what_remains(spark, caplog):
    sources = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, target double")
    tied = [("a", "en", 0, 1000), ("a", "de", 0, 1), ("b", "de", 0, 1000), ("b", "en", 0, 1)]
    cells = lambda rows: spark.createDataFrame(rows, "source string, lang string, topic int, tokens long")
    got = rake(cells(tied), sources, {"en": 0.6, "de": 0.4}, {0: 1.0}).toPandas()
    assert abs((got.tokens * got.weight)[got.lang == "en"].sum() / 2002 - 0.6) < 2e-3 and not caplog.records
    rake(cells(tied[::2]), sources, {"en": 0.6, "de": 0.4}, {0: 1.0})
    assert "25.0% off" in caplog.text


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: junk is full of symbols, rude ones hold an invented insult."""
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(600):
        junk, rude = i % 4 == 0, i % 5 == 0
        text = sentence(rng, 40)
        text = text.replace(" ", "%% ") if junk else text
        texts.append((i, text + (" blargface" if rude else ""), "en", "a", None, 5, None))
        labels.append((i, int(not junk), int(rude)))
    return spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_learn_and_score_every_row(docs, none, labelled):
    texts, labels = labelled
    train, test = labels.where("doc_id % 3 != 1"), labels.where("doc_id % 3 = 1")
    machine = quality.train(texts, train, "quality", ["n_words"])
    forest = rules.train(texts, train, "quality")
    chain = toxicity.train(texts, train.withColumn("rude", F.col("toxic")), ["rude", "toxic"])
    for scored, label in (
        (quality.quality_score(texts, machine, ["n_words"]), "quality"), (rules.apply_rules(texts, forest), "quality"),
        (toxicity.toxicity(texts, chain, ["rude", "score"]), "toxic"),
    ):
        right = scored.join(test, "doc_id").agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]
        assert right > 0.95
    for odd in (docs, none):
        for scored in (quality.quality_score(odd, machine, ["n_words"]), rules.apply_rules(odd, forest), toxicity.toxicity(odd, chain, ["rude", "score"])):
            assert scored.count() == odd.count() == scored.where("score between 0 and 1").count()
    assert toxicity.drop_toxic(docs, chain).dtypes == docs.dtypes
    nothing = labels.limit(0)
    assert quality.quality_score(docs, quality.train(texts, nothing, "quality")).where("score between 0 and 1").count() == docs.count()
    assert rules.apply_rules(docs, rules.train(texts, nothing, "quality")).count() == docs.count()
    assert toxicity.toxicity(docs, toxicity.train(texts, nothing, ["toxic"]), ["toxic"]).count() == docs.count()


def test_rules_never_rise_with_a_constrained_statistic():
    rng = np.random.default_rng(0)
    x = rng.random((800, 2))
    y = ((x[:, 0] < 0.5) ^ (rng.random(800) < 0.2)).astype(float)
    forest = rules.fit(x, y, np.array([-1, 0]))
    grid = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.3)])
    assert (np.diff(forest(grid)) <= 1e-12).all()


def test_statistics_of_form(spark):
    text = "a b c d e x\n a\na b c d e\n\n a\n# |"
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    got = rules.apply_rules(docs, rules.fit(np.zeros((0, 10)), np.zeros(0), np.zeros(10))).first()
    assert [got[c] for c in COUNTS[:5]] == [15, 15, 2, 1, 10]


def test_languages_are_told_apart(spark, none):
    rng = random.Random(2)
    # Made-up words of two invented languages.
    speak = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(12))
    parts = {"aa": ["ka", "to", "mi"], "bb": ["ßel", "ung", "ö"]}
    rows = [(i, speak(parts[k]), k) for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows + [(500, None, "aa"), (501, "12 %", None), (502, "", "bb")], "doc_id int, text string, lang string")
    trees = language.train(docs.where("doc_id % 4 != 2"))
    got = {r.doc_id: r for r in language.identify(docs, trees).collect()}
    assert all(got[i].lang_pred == k and got[i].score > 0.9 for i, _, k in rows)
    assert [got[i].lang_pred for i in (500, 501, 502)] == ["und"] * 3
    assert language.identify(none, trees).count() == 0
    untrained = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, untrained).collect()} == {"und"}


def test_code_lengths_make_a_probability():
    """From any context, all bytes together leave no more than probability one."""
    words = [b"abab ", b"abc ", b"b "]
    from ledgerlens.llm.wordspans import find_words, slices
    import pyarrow as pa

    _, data, bounds = next(slices(pa.array([b"".join(words).decode()])))
    found = find_words(data, bounds, language._LETTERS)
    gram, order, _ = language._grams(found, np.arange(len(found)))
    key, n = np.unique(np.concatenate([language._key(gram[order >= k], k) for k in range(language.ORDER + 1)]), return_counts=True)
    trees = language.build(["x"], [key], [n])
    for context, known in ((b"    ", 1), (b"  ab", 3), (b" aba", 4)):
        base = int.from_bytes(context, "big") << 8
        grams = np.array([base | b for b in range(256)], np.uint64)
        assert np.exp2(-trees.lengths(grams, np.full(256, known))[:, 0].astype(float)).sum() <= 1 + 1e-6


def test_block_pairs_meet_wherever_fingerprints_are_close(spark):
    rng = random.Random(4)
    pairs = []
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        pairs.append([int(np.uint64(x).view(np.int64)) for x in (a, b)])
    found = {r.fingerprint: r.component for r in linked_fingerprints(spark.createDataFrame([(x,) for p in pairs for x in p], "fingerprint long"), 4).collect()}
    assert all(found[a] == found[b] for a, b in pairs) and len(set(found.values())) == 300
