"""Page texts, archives, token files, packing and vector search on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from impressa.llm import decontamination, html_extraction, packing, similar_texts, token_files, vector_search, warc
from impressa.llm.text_encoder import TextEncoder, encoder
from impressa.session import ship_package


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    ship_package(spark)


def tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


TEXTS = ["", "a  b", "a \n b", " a ", "\n", "a\n\nb", "x\t y\t\n", "It's o.k.  Yes!\n\n\nNo", "<|endoftext|> hi", "you<|EndOfText|>", "<|startoftext|>", "\0a b", "á ́b", "Straße İstanbul ΑΣ. 12.5,", "\r\nq\r", "　 u\xa0v", "The cat. The CAT, the cats!"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_encoding_equals_the_tokenizer(name):
    path = tokenizer_file(name)
    whole, ours = Tokenizer.from_file(path), TextEncoder(path)
    pick = random.Random(2)
    texts = TEXTS + ["".join(pick.choices(TEXTS + [" the", ".", "\n", "'s", " Ab"], k=6)) for _ in range(400)]
    for text in texts * 2:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_ids_do_not_depend_on_how_many_words_are_remembered():
    path = tokenizer_file("word_bpe_49k.json")
    few, many = encoder(path, 2), encoder(path, 1000)
    assert few is not many
    for text in TEXTS * 2:
        assert few.encode(text) == many.encode(text), repr(text)


def test_blocks_of_ids_read_back():
    pick = np.random.default_rng(3)
    for high in (1, 2, 300, 50_000, 2**32 - 1):
        ids = pick.integers(0, high, 4 * token_files.BLOCK).astype("<u4")
        ids[::97] = 2**32 - 1
        blocks = token_files.encode_blocks(ids)
        starts = np.cumsum([0, *map(len, blocks[:-1])])
        assert (token_files.decode_blocks(memoryview(b"".join(blocks)), starts) == ids).all()


def test_token_files_hold_every_document_in_order(spark, scratch_dir):
    path = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = [(i * 37 % 101, f"text {i} " * (i % 9)) for i in range(101)] + [(None, "no id"), (500, None)]
    token_files.write(spark.createDataFrame(rows, "doc_id long, text string"), scratch_dir + "/ids", path, end_id=1, shard_bytes=1500)
    found = {r.doc_id: r for r in token_files.read(spark, scratch_dir + "/ids").collect()}
    start = 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[doc_id].start, np.frombuffer(found[doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert len(found) == len(rows)


def test_pieces_fill_sequences_without_gaps(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = [(i, "word " * (i * 13 % 90)) for i in range(120)] + [(1000, None), (1001, "")]
    pieces = packing.cut(spark.createDataFrame(rows, "doc_id long, text string"), path, end_id=0, tokens=64)
    placed = packing.place(pieces, packing.Capacity(tokens=64, documents=5)).toPandas()
    for _, own in placed.sort_values("piece").groupby("doc_id"):
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert (own["length"].iloc[1:] == 64).all()
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 64 and len(sequence) <= 5


@pytest.mark.parametrize("choose", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(choose):
    lengths = np.random.default_rng(4).integers(1, 100, 400)
    capacity = packing.Capacity(100, documents=4, attention=6000, weights=(1.0, 0.3, 0.3), choose=choose)
    sequence, _ = packing.best_fit(lengths, capacity)
    for s in set(sequence.tolist()):
        own = lengths[sequence == s]
        assert len(own) == 1 or (own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 6000)


def test_archives_read_back_and_store_equal_payloads_once(spark, scratch_dir):
    pages = [(i, f"http://a.example/{i} ü", f"<p>page {i % 7} é</p>" * 20) for i in range(40)] + [(100, None, None), (101, "x", ""), (None, "y", "no id")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write(table, scratch_dir + "/a", roll_bytes=1500, shard_bytes=6000)
    found = {r.page_id: r for r in warc.read(spark, scratch_dir + "/a").collect()}
    assert len(found) == len(pages) and files.count() > 2
    for page_id, _, html in pages:
        newest = max((p for p, _, h in pages if (h or "") == (html or "") and p is not None), default=None)
        row = found[page_id]
        assert (row.payload_digest, row.payload_bytes) == (warc.sha1_base32((html or "").encode()), len((html or "").encode()))
        assert (row.record_type, row.refers_to, row.html) == (("response", None, html or "") if page_id == newest else ("revisit", newest, None))
    warc.write(table.repartition(5), scratch_dir + "/b", roll_bytes=1500, shard_bytes=6000)
    read = lambda folder: {n: open(os.path.join(folder, n), "rb").read() for n in os.listdir(folder) if n.endswith(".gz")}
    assert read(scratch_dir + "/a") == read(scratch_dir + "/b")


def test_main_text_without_what_surrounds_it(spark):
    say = "Plain words about the weather in a small town by the sea. " * 3
    pages = [
        f"<nav><a>Home</a></nav><article><h1>Title</h1><p>{say}&amp; more<p>B<b>o</b>ld.</article><footer>End</footer>",
        f'<div class="menu"><a>Home</a></div><div id="content"><h1>Title</h1><p>{say}</p><p>Short.</p></div><div id="sidebar"><p>{say}</p></div><div class="comments"><p>{say}</p></div>',
        f"<main><p>{say}</p><form>Your mail</form><aside>{say}</aside><script>var a = '<p>';</script></main>",
        "",
        None,
    ]
    rows = spark.createDataFrame([(p, 1) for p in pages], "html string, text int")
    words = " ".join(say.split())
    found = [r.text for r in html_extraction.extract(rows, html_extraction.train()).collect()]
    assert found == [f"Title {words} & more Bold.", f"Title {words} Short.", words, "", ""]


@pytest.mark.parametrize("start", ["</head><body>", "<body>", "", "</title></head>"])
def test_main_text_of_pages_whose_head_is_not_closed(start):
    say = " ".join(["Plain words about the weather in a small town by the sea."] * 3)
    head = "<html><head><meta charset=utf-8><title>Name</title>\n<style>p {}</style><noscript><img src=a></noscript><script>var a = '<p>';</script>\n"
    pages = [f"{head}{start}<article><p>{say}</p></article>", f"{head}{start}{say}"]
    assert html_extraction.train().extract(pages) == [say, say]


ELEMENTS = {
    "list": "<ul><li>One</li><li>Two words</li></ul><ol><li>First</li></ol>",
    "table": "<table><caption>Towns</caption><tr><th>Town</th><td>12</td></tr></table>",
    "code": "<pre>x = 1</pre>",
    "quote": "<blockquote><p>So it is.</p></blockquote>",
    "figure": "<figure><img src=a><figcaption>The sea</figcaption></figure>",
    "details": "<details><summary>More</summary>Hidden words</details>",
    "terms": "<dl><dt>Sea</dt><dd>Water</dd></dl>",
    "formula": "<p>As <math><mi>x</mi></math> grows</p>",
}


@pytest.mark.parametrize("element", ELEMENTS)
@pytest.mark.parametrize("holder", ["article", 'div class="post-content"'])
def test_main_text_keeps_every_element_of_an_article(element, holder):
    say = "Plain words about the weather in a small town by the sea."
    text = f"<h1>Title</h1><p>{say}</p>{ELEMENTS[element]}<p>End.</p>"
    page = f"<nav><ul><li><a href=/>Home</a></li></ul></nav><{holder}>{text}</{holder.split()[0]}><footer><p>Legal</p></footer>"
    assert html_extraction.train().extract([page])[0].split() == re.sub("<[^>]+>", " ", text).split()


def test_main_text_of_short_pages_and_malformed_markup():
    pages = {"hello": "hello", "<p>One short one.</p>": "One short one.", "<div class=wrapper><p>Hi there.</p></div>": "Hi there.", "<article>Hi</article>": "Hi"}
    pages |= {"<![foo[x]]>a": "a", "<![if !IE]>b<![endif]>": "b", "<nav><a>Home</a></nav>": ""}
    assert html_extraction.train().extract(list(pages)) == list(pages.values())
    pick = random.Random(1)
    markup = ["<", "!", "[", "]", ">", "--", "</", "a", "p", "?", "CDATA[", "doctype", "&#x", ";", "=", '"', "title", "script", "/"]
    html_extraction.train().extract(["".join(pick.choices(markup, k=pick.randint(1, 14))) for _ in range(3000)])


def test_nearest_vectors_equal_comparing_all(spark):
    pick = np.random.default_rng(5)
    vectors = pick.normal(size=(300, 12)).astype(np.float32)
    vectors[50:120] = vectors[50]  # one frequent vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (None, vectors[0].tolist()), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=5).toPandas()
    exact = vectors.astype(np.float64)
    hits = 0
    for query, near in found.sort_values("rank").groupby("query_id"):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(300), -np.round(scores, 9)))[:5]
        assert near["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(near["score"], scores[near["vec_id"]])
        hits += len(set(best) & set(near["vec_id"]))
    assert found["query_id"].nunique() == 15 and hits >= 0.9 * 75
    assert vector_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_large_ids_stay_exact_beside_a_null_one(spark, scratch_dir):
    big = [(1 << 60) + 1, (1 << 60) + 3, None]
    texts = ["first of three texts that are unlike", "here the second one, made of other words", "and at last a third without any id"]
    docs = spark.createDataFrame(list(zip(big, texts)), "doc_id long, text string").coalesce(1)
    ids = lambda found, name="doc_id": sorted((r[name] for r in found.collect()), key=lambda i: i or 0)
    expected = [None, *big[:2]]
    assert ids(similar_texts.link_similar(docs)) == ids(similar_texts.link_similar(docs), "component_id") == expected
    assert ids(decontamination.find_leaks(docs, docs.selectExpr("doc_id as item_id", "text"))) == expected
    assert ids(packing.place(packing.cut(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0))) == expected
    token_files.write(docs, scratch_dir + "/ids", tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert ids(token_files.read(spark, scratch_dir + "/ids")) == expected
    pages = docs.selectExpr("doc_id as page_id", "'http://a.example' as url", "text as html")
    again = pages.where("page_id is null or page_id % 4 = 1").selectExpr("page_id - 1 as page_id", "url", "html")
    warc.write(pages.union(again), scratch_dir + "/archive")
    found = {(r.page_id, r.refers_to) for r in warc.read(spark, scratch_dir + "/archive").collect()}
    assert found == {(None, None), (big[0], None), (big[1], None), (big[0] - 1, big[0])}


def test_token_files_are_not_read_into_memory_as_a_whole(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    token_files.write(docs, scratch_dir + "/ids", tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert "content" not in token_files.read(spark, scratch_dir + "/ids")._jdf.queryExecution().toString()
