"""The training-data operators against brute force, exact round trips and hand-made rows.

All texts, pages and vectors are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import random
import re
import time
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chorus.llm import archives, exact, html, language, lines, mixing, packing, simhash, topk, urls
from chorus.llm.components import components

DOC = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, sources=None, ids=None):
    """Documents with an extra column whose name operators might use themselves."""
    rows = [(i if ids is None else ids[i], text, "en", sources[i] if sources else "a", len(text or ""))
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOC).withColumn("fingerprint", F.lit("own")).withColumn("size", F.lit(-1))


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(words))


ODD = [None, "", " \t\n", "One two", "one  two", "One two", "É́ 漢字 😀", "x" * 40_000, "a b c " * 9_000]


# --- exact copies ---

def test_exact_copies_match_grouping_by_text(spark):
    texts = ODD + ["same text here"] * 50
    got = {r["doc_id"]: r for r in exact.find_copies(documents(spark, texts)).collect()}
    clean = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, text in enumerate(clean):
        first = clean.index(text)
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (first, clean.count(text), i == first)
        assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_keep_one(spark):
    docs = documents(spark, ["a b", "a b", "a  b", "c", None, None], ids=[1, 1, 2, 3, None, None])
    assert exact.find_copies(docs).where("kept").count() == 3
    left = exact.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in left.collect()) == [(False, 1), (False, 3), (True, 0)]
    assert exact.drop_copies(docs.limit(0)).count() == 0


def test_quotient_filters_merge_losslessly():
    values = np.random.default_rng(3).integers(0, 1 << 63, 500, dtype=np.uint64)
    values[:200] = values[200:400]
    parts = [exact.fingerprints_of(exact.runs_of(x, np.ones(len(x)))) for x in np.split(values, 5)]
    merged, counts = exact.fingerprints_of(exact.runs_of(*(np.concatenate(x) for x in zip(*parts))))
    assert dict(zip(merged.tolist(), counts.tolist())) == dict(zip(*(x.tolist() for x in np.unique(values, return_counts=True))))


# --- near copies ---

def simple_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(1)
    base = [sentence(rng, 60) for _ in range(12)]
    texts = ODD[:7] + base + [re.sub(r"\w+", "changed", t, count=1) for t in base] + base[:3] * 20
    prints = [simple_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = sorted(simhash.near_copies(documents(spark, texts)).collect())
    assert [(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got] == [
        (i, f"{prints[i]:016x}", group[i]) for i in range(len(texts))]
    left = simhash.drop_near_copies(documents(spark, texts))
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(group))
    assert simhash.near_copies(documents(spark, texts).limit(0)).count() == 0


def test_other_texts_with_the_id_of_a_copy_stay(spark):
    rng = random.Random(12)
    copied, other = sentence(rng, 60), sentence(rng, 60)
    left = simhash.drop_near_copies(documents(spark, [copied, copied, other, None], ids=[1, 2, 2, None]))
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in left.collect()) == [(0, ""), (1, copied), (2, other)]


def test_shard_links_connect_chains(spark):
    values = [0, 0b11, 0b1111, 0b111111, 1 << 40 | 0b10101010101]
    links = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r["node"]: r["root"] for r in components(simhash.near_links(links)).collect()}
    assert found == {0b11: 0, 0b1111: 0, 0b111111: 0}


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id + 1 AS node", "id AS other")
    assert components(chain).where("root = 0").count() == 300


# --- packing ---

@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_are_tokenized_like_whole_texts(vocabulary):
    tokenizer, whole = packing.WordTokenizer(vocabulary), Tokenizer.from_file(vocabulary)
    texts = [t for t in ODD if t] + ["Don't STOP,now!!  we'll 12 ΣΑΣ İx ½ ²", "<|endoftext|> a", "a\x1fb c\x85d　e"]
    for text in texts * 2:
        assert np.frombuffer(tokenizer(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text[:50]


def test_pieces_fill_sequences_without_gaps(spark, vocabulary):
    rng = random.Random(2)
    texts = ODD + [sentence(rng, rng.randrange(1, 60)) for _ in range(80)] + ["again and again"] * 40
    packed = packing.pack(packing.token_pieces(documents(spark, texts), vocabulary, length=64), length=64)
    rows = [r.asDict() for r in packed.collect()]
    encoder = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        ids = np.append(encoder.encode(text or "", add_special_tokens=False).ids, 1).astype("<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 64))
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(ids[k:k + 64].tobytes()) for k in range(0, len(ids), 64)]
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 64) + 1


def test_fullest_combination_is_optimal():
    rng = random.Random(4)
    for _ in range(200):
        counts = {rng.randrange(1, 40): rng.randrange(1, 4) for _ in range(5)}
        sums = {max(counts)}
        for length, n in counts.items():
            copies = n - (length == max(counts))
            sums = {s + k * length for s in sums for k in range(copies + 1) if s + k * length <= 50}
        taken = packing.fullest(counts, 50)
        assert all(n <= counts[length] for length, n in taken.items())
        assert sum(length * n for length, n in taken.items()) == max(sums)


# --- language ---

def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    common = {"aa": ["bato", "rilo", "sumi", "kela"], "bb": ["strunk", "grolf", "wecht", "schlim"],
              "cc": ["oueau", "eaux", "aille", "oire"]}
    rows = [(i, " ".join(rng.choice(common[k]) for _ in range(12)), k) for i in range(120) for k in (list(common)[i % 3],)]
    docs = spark.createDataFrame(rows + [(500, None, "aa"), (501, "12 !!", None), (502, "", "bb")], "doc_id long, text string, lang string")
    out = language.held_out("doc_id")
    model = language.train(docs.where(~out))
    got = docs.select("*", language.language("text", model).alias("p")).collect()
    assert all(r["p"]["lang_pred"] == (r["lang"] if r["doc_id"] < 500 else "und") for r in got)
    assert all(0 <= r["p"]["score"] <= 1 for r in got)
    assert language.train(docs.limit(0)).predict("bato") == ("und", 0.0, True)


def test_training_sample_keeps_its_size_with_copies(spark, monkeypatch):
    sizes, stored = [], language.stored
    monkeypatch.setattr(language, "stored", lambda sample: sizes.append(sample.groupBy("text").count().collect()) or stored(sample))
    docs = spark.range(6000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'one text', concat('text ', id)) AS text", "'aa' AS lang")
    language.train(docs, rows_per_language=600)
    found = {r["text"]: r["count"] for r in sizes[0]}
    assert 150 < found["one text"] < 250 and 500 < sum(found.values()) < 700


@pytest.mark.parametrize("classes", [2, 4, 6, 30])
def test_codewords_differ(classes):
    code = language.codewords(classes)
    distance = (code[:, None] != code[None]).sum(axis=2)
    assert distance[~np.eye(classes, dtype=bool)].min() >= max(1, code.shape[1] // 4)


# --- repeated passages ---

def test_later_runs_go_and_short_ones_stay(spark):
    rng = random.Random(6)
    run, short = [sentence(rng, 20) for _ in range(4)], "All rights reserved."
    own = [sentence(rng, 30) for _ in range(8)]
    texts = ["\n".join([own[0], *run, own[1], short]), "\n".join([own[2], "", *run[:3], own[3], short]),
             "\n".join([own[4], *run[:2], own[5]]), "\n".join([*run, own[6]]), None, "", "\n".join([own[7]] * 6)]
    got = {r["doc_id"]: r for r in lines.drop_repeated_runs(documents(spark, texts)).collect()}
    assert got[0]["text"] == texts[0]
    assert got[1]["text"] == "\n".join([own[2], "", own[3], short]) and got[1]["removed_lines"] == 3
    assert got[2]["text"] == texts[2]  # 40 words
    assert got[3]["text"] == own[6]
    assert (got[4]["text"], got[5]["text"]) == (None, "")
    assert got[6]["text"] == "\n".join([own[7]] * 2)
    assert got[0]["fingerprint"] == "own"


def test_runs_go_up_to_their_last_line(spark):
    rng = random.Random(9)
    long, short, next_one = sentence(rng, 60), sentence(rng, 30), sentence(rng, 10)
    own = [sentence(rng, 30) for _ in range(5)]
    texts = ["\n".join([own[0], long, own[1]]), "\n".join([long, short, next_one, own[2]]),
             "\n".join([own[3], long, short, own[4]]), "\n".join([own[3], long, short, next_one]),
             "\n".join([short, long]), "\n".join([next_one, short, own[2]])]
    got = [r["text"] for r in lines.drop_repeated_runs(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], "\n".join([short, next_one, own[2]]), "\n".join([own[3], own[4]]), "", short, texts[5]]


def test_exactly_the_lines_of_earlier_passages_go(spark):
    rng = random.Random(10)
    pool = [sentence(rng, n) for n in (1, 2, 3, 4, 5, 6, 9, 12)]
    texts = [[rng.choice(pool) for _ in range(rng.randrange(1, 9))] for _ in range(150)]
    texts = [t for t in texts if len(set(t)) == len(t)]
    earlier, expected = set(), []
    for text in texts:
        passages = [(i, j) for i in range(len(text)) for j in range(i + 1, len(text) + 1)
                    if sum(len(line.split()) for line in text[i:j]) >= 10]
        gone = {k for i, j in passages if tuple(text[i:j]) in earlier for k in range(i, j)}
        expected.append("\n".join(line for k, line in enumerate(text) if k not in gone))
        earlier |= {tuple(text[i:j]) for i, j in passages}
    docs = documents(spark, ["\n".join(t) for t in texts])
    got = [r["text"] for r in lines.drop_repeated_runs(docs, min_words=10).orderBy("doc_id").collect()]
    assert got == expected and any(len(t) for t in got[-20:])


# --- search ---

def test_top_k_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROWS", 40)
    monkeypatch.setattr(topk, "QUERIES", 3)
    rng = np.random.default_rng(7)
    vectors = [[float(x) for x in row] for row in rng.normal(size=(150, 8)).round(1)]
    vectors[20:60] = [vectors[20]] * 40  # ties
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, vectors[0])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>")
    ready = topk.quantised(table, "vec_id", "embedding")
    got = [tuple(r) for r in topk.top_k(ready, ready.where("id % 10 = 0"), 5).collect()]
    whole = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 150, 10):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(150) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(got) == expected
    few = ready.where("id < 3")
    assert topk.top_k(few, few.where("id = 0"), 5).count() == 2
    assert topk.top_k(few.limit(0), few.limit(0), 5).count() == 0


# --- mixing ---

def test_mix_reaches_capped_targets(spark):
    rng = random.Random(8)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(600)] + ["z"]
    texts = [sentence(rng, rng.randrange(1, 40)) for _ in range(600)] + [None]
    docs = documents(spark, texts, sources)
    rows = mixing.mix_counts(docs).collect()
    sizes = {s: sum(r["size"] for r in rows if r["source"] == s) for s in set(sources)}
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights, capped = {s: i % 3 + 1 for i, s in enumerate(order)}, set()
    while True:
        free = [s for s in order if s not in capped]
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weights[s] / sum(weights[x] for x in free) for s in order}
        over = {s for s in free if target[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for s in order:
        own = [r for r in rows if r["source"] == s]
        assert all(r["target"] == pytest.approx(target[s]) and r["source_size"] == sizes[s] for r in own)
        assert abs(sum(r["size"] * r["copies"] for r in own) - target[s]) <= 40
        assert max(r["copies"] for r in own) <= 3
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in rows)
    assert sorted(map(tuple, mixing.mix_counts(docs.repartition(5)).collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert mixing.mix_counts(docs.limit(0)).count() == 0


# --- urls ---

RULES = [urls.Rule("allow", "com"), urls.Rule("block", "example.com", "/en/"), urls.Rule("allow", "www.example.com", "/en/"),
         urls.Rule("block", "net", "/es/")]


@pytest.mark.parametrize("url,expected", [
    ("http://WWW.Example.com/en/x?q=/fr/", ("www.example.com", "/en/x", "www.example.com/en/", "allow")),
    ("http://a.example.com/en/", ("a.example.com", "/en/", "example.com/en/", "block")),
    ("http://notexample.com/en/", ("notexample.com", "/en/", "com/", "allow")),
    ("https://net/es/1#x", ("net", "/es/1", "net/es/", "block")),
    ("https://a.net?x=/es/", ("a.net", "", None, "allow")),
    ("no scheme.com/en/", ("", "", None, "allow")), (None, ("", "", None, "allow")), ("", ("", "", None, "allow")),
])
def test_longest_rule_wins(spark, url, expected):
    page = spark.createDataFrame([(1, url, "own")], "page_id long, url string, rule string")
    row = urls.judge_urls(page, RULES).first()
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected


def test_every_column_of_pages_stays(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", "own", "own")], "page_id long, url string, judged string, page string")
    assert urls.judge_urls(pages, RULES).first().asDict() == {
        "page_id": 1, "url": "http://a.com/", "judged": "own", "page": "own", "host": "a.com", "path": "/", "rule": "com/", "verdict": "allow"}
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(4000).selectExpr("concat('key', id) AS key")
    listed = {f"key{i}" for i in range(0, 4000, 7)}
    cascade = urls.build_cascade(listed, universe, 4000)
    assert len(cascade.levels) > 1
    assert {f"key{i}" for i in range(4000) if f"key{i}" in cascade} == listed


# --- pages ---

def test_main_text_leaves_furniture():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Site</a></header>
    <nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies, many, many of them, to serve you better.</div>
    <div id=main><article><header><h1>Head &amp; tail</h1></header><p>First  <b>long</b> text, with commas,
    and more text.<p>Short.<script>var a = "<p>no</p>";</script><ul><li>Item one<li>Item&nbsp;two</ul><!-- <p>gone</p> -->
    <blockquote>Quoted words.</blockquote><aside>Aside</aside></article></div>
    <section id="comments"><p>A reader's very long comment, with commas, and more, and more, and more words than others.</p></section>
    <form><label>Name</label><input></form><footer>&copy; 2020</footer></body></html>"""
    assert html.main_text(page) == ("Head & tail\nFirst long text, with commas, and more text.\nShort.\nItem one\nItem two\n"
                                    "Quoted words.")


LONG = "A sentence of the article, with commas, and more of it."


@pytest.mark.parametrize("page", [
    f"<article><h1>Title</h1><p>{LONG}</p><ul>{f'<li>{LONG * 3}</li>' * 20}</ul><p>{LONG}</p></article>",
    f"<article><h1>Title</h1><section id=a><p>{LONG * 30}</p></section><section id=b><p>{LONG}</p></section></article>",
    f"<div><h1>Title</h1><div id=a><p>{LONG * 30}</p></div><div id=b><p>{LONG}</p></div></div>",
    f"<div><div><h1>Title</h1></div><div id=a><h2>Part</h2><p>{LONG}</p></div></div>",
    f"<div><h2>Title</h2><div id=a><p>{LONG}</p><p>{LONG}</p></div></div>",
])
def test_main_text_is_whole(page):
    assert html.main_text(f"<body>{page}</body>").split() == re.sub("<[^>]*>", " ", page).split()


@pytest.mark.parametrize("page", [
    f'<div class="content no-sidebar"><article><h1>Title</h1><p>{LONG}</p></article></div>',
    f'<div class="sidebar"><article><h1>Title</h1><p>{LONG}</p></article></div>',
    f'<form action="/"><div class="share"><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div></form>',
    f'<article><h1>Title</h1><p>By A. B.</p><div class="share"><p>{LONG}</p><p>{LONG}</p></div></article>',
    f'<article><h1>Title</h1><p>{LONG}</p><section id="discussion"><h2>Discussion</h2><p>{LONG}</p></section></article>',
    f'<article><p>{LONG}</p><h2 id="related-work">Related work</h2><p>{LONG}</p><h2 id="notice">Notice</h2><p>{LONG}</p></article>',
])
def test_names_of_furniture_cost_no_main_text(page):
    assert html.main_text(f"<body>{page}</body>").split() == re.sub("<[^>]*>", " ", page).split()


@pytest.mark.parametrize("name", ["comments", "comment-list", "sidebar-left", "site-header", "wide ad", "ad-300 x", "related_posts"])
def test_furniture_beside_an_article_goes(name):
    article = f"<article><h1>Title</h1><p>{LONG * 2}</p></article>"
    page = f'<form>{article}<div class="{name}">{f"<p>{LONG}</p>" * 30}</div></form>'
    assert html.main_text(page) == f"Title\n{LONG * 2}"


MENU = '<div class="{}"><a href=/>Home</a> <a href=/n>News</a> <a href=/a>About</a></div>'


@pytest.mark.parametrize("page", [
    f"{MENU.format('topbar')}<div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div>",
    f"<article><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></article><div class=usercomments><p>{LONG}</p></div>",
    f"<article><h1 title=it's>Title</h1><p>{LONG}</p><p>{LONG}</p></article>",
])
def test_menus_and_comments_of_unknown_names_go(page):
    assert html.main_text(page) == f"Title\n{LONG}\n{LONG}"


def test_ratios_of_paths_choose_the_text(monkeypatch):
    page = f"<div>{MENU.format('x')}<div class=y><p>{LONG}</p><p>{LONG}</p></div></div>"
    assert html.main_text(page) == f"{LONG}\n{LONG}"
    monkeypatch.setattr(html, "content_paths", lambda texts: [path for path, _ in texts])
    assert html.main_text(page) == f"Home News About\n{LONG}\n{LONG}"


@pytest.mark.parametrize("page,text", [
    ("<div>" * 100_000 + "x", "x"), ("<div>x" * 100_000, "\n".join("x" * 100_000)),
    ("<div>" * 50_000 + "</span></p>" * 50_000 + "y", "y"),
])
def test_deep_nesting_takes_time_in_proportion(page, text):
    start = time.process_time()
    assert html.main_text(page) == text
    assert time.process_time() - start < 20


@pytest.mark.parametrize("page,text", [(None, ""), ("", ""), ("plain &lt;text", "plain <text"), ("<p>cut <b>short", "cut short"),
                                       ("<nav>only</nav>", ""), ("<p>a<br>b</p></div></p>c", "a b\nc"), ("<p>x</p>" * 3000, "\n".join("x" * 3000))])
def test_odd_pages(page, text):
    assert html.main_text(page) == text


# --- archives ---

def test_archived_pages_come_back(spark, tmp_path):
    bodies = ["<p>é</p>", None, "", "<p>é</p>", "x" * 200_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://a.com/{i}\r\nX: y", b) for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string")
    paths = archives.write_archives(pages, f"file://{tmp_path}/out")
    got = {r["record_id"]: r for r in archives.read_records(paths).collect()}
    for i, body in enumerate(bodies):
        data, first = (body or "").encode(), [b or "" for b in bodies].index(body or "")
        row = got[f"urn:page:{i}"]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["payload_bytes"] == len(data)
        assert (row["record_type"], row["refers_to"]) == (("response", None) if i == first else ("revisit", f"urn:page:{first}"))
        assert row["payload"] == (data if i == first else None)
    large = archives.write_archives(pages, f"file://{tmp_path}/large", min_bytes=100)
    assert archives.read_records(large).where("record_type = 'revisit'").count() == 0
    assert archives.read_records(archives.write_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_records_are_read_by_several_tasks(spark, tmp_path):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("http://a.com/").alias("url"),
                                    F.repeat(F.sha2(F.col("id").cast("string"), 256), F.lit(50)).alias("html"))
    records = archives.read_records(archives.write_archives(pages.coalesce(1), f"file://{tmp_path}/out"), payload=False)
    tasks = records.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 400 and len(tasks) > 4


def test_indexes_with_sort_keys(spark, tmp_path):
    data = archives.record("urn:page:1", "http://a.com/", b"hello", None)
    line = b'com,a)/ 20260101000000 {"url": "http://a.com/", "filename": "data.warc", "offset": "3", "length": "%d"}\n'
    packed = gzip.compress(data)
    with zipfile.ZipFile(tmp_path / "one.wacz", "w") as package:
        package.writestr("archive/data.warc", b"..." + packed)
        package.writestr("indexes/index.cdx", line % len(packed))
    paths = spark.createDataFrame([(f"file://{tmp_path}/one.wacz",)], "path string")
    row = archives.read_records(paths).first()
    assert (row["record_id"], row["payload"]) == ("urn:page:1", b"hello")


@pytest.mark.parametrize("wide", [False, True])
def test_members_are_found_with_and_without_zip64(tmp_path, monkeypatch, wide):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.writestr("one", b"a" * 50)
        package.writestr("two", b"b" * 70)
        package.comment = b"a comment"
    with pa.BufferReader(buffer.getvalue()) as source:
        found = {m.name: source.read_at(m.size, m.start) for m in archives.members(source)}
    assert found == {"one": b"a" * 50, "two": b"b" * 70}
