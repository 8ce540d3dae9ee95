"""Text, page and conversation operators on small rows that the tests make up."""

import os
import random
import zlib

import numpy as np
import pytest

from crystalsieve.llm import byte_bpe, chat_format, html_text, language_id, packing, quality, url_filter
from crystalsieve.llm.queries import tokenizer_file

PIECES = ["a", "B", " ", "  ", "\n", "\t", "é", "ß", "'s", "'LL", "1", "23", "!!", ".", "́", "\x1c", " ", "İ", "Σ", "漢字", "🎉", "_", " the", "<|endoftext|>", "ing,"]


def random_texts(n, seed=1):
    r = random.Random(seed)
    return ["", " ", "x" * 900, *["".join(r.choices(PIECES, k=r.randint(0, 30))) for _ in range(n)]]


def test_byte_bpe_equals_the_public_library():
    import tiktoken
    tokens = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    expected = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoder, texts = byte_bpe.BytePairEncoder(tokens), random_texts(3000)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_long_unbroken_runs(monkeypatch):
    import time

    import tiktoken
    tokens = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoder, r = byte_bpe.BytePairEncoder(tokens), random.Random(6)
    expected = tiktoken.Encoding("own", pat_str=r" ?\p{L}+|[^\p{L}]+", mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    long = "".join(r.choices(["the", "e", "a", "tion", "q", "é", "漢"], k=8_000))
    assert np.frombuffer(encoder.encode([long])[0], "<u4").tolist() == expected.encode_ordinary(long)
    monkeypatch.setattr(byte_bpe, "SIDE_BY_SIDE", 0)
    assert byte_bpe.BytePairEncoder(tokens).encode([long[:900]]) == encoder.encode([long[:900]])
    monkeypatch.undo()
    begun = time.process_time()
    text = "".join(r.choices("etaoinshrdlu", k=1 << 20))
    assert encoder.decode(encoder.encode([text])[0]) == text.encode() and time.process_time() - begun < 60


def test_packing_keeps_every_token_once(spark, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "SHARD_PIECES", 60)
    source = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(source)
    tokenizer.encode_special_tokens = True
    texts = [None, *random_texts(300, seed=4), "long text " * 90]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_sequences(df, source, capacity=64).collect()
    sequences = {}
    found = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(found) == len(rows)
    for doc, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.SEPARATOR_ID], "<u4")
        for piece, start in enumerate(range(0, len(ids), 64)):
            r = found.pop((doc, piece))
            part = ids[start:start + 64]
            assert (r["start"], r["length"], r["ids_crc32"]) == (start, len(part), zlib.crc32(part.tobytes()))
            sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert not found
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.02 * -(-sum(r["length"] for r in rows) // 64) + 1


def test_repeated_words_cost_a_fraction_of_the_tokenizer():
    import time

    import pyarrow as pa
    r = random.Random(8)
    words = ["".join(r.choices(["th", "er", "ión", "ß", "q", "a", "한", "e\u0301"], k=r.randint(1, 14))) + r.choice(["", "", ",", "!?", "'s", "7"]) for _ in range(3000)]
    texts = ["", None, *[" ".join(r.choices(words, k=1000)) for _ in range(500)]]
    encoder = packing.WordTokens(tokenizer_file("word_bpe_49k.json"))
    assert encoder.encode(pa.array([None], pa.string())) == [b""]
    begun = time.process_time()
    found = encoder.encode(pa.array(texts))
    spent, begun = time.process_time() - begun, time.process_time()
    expected = encoder.tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
    assert spent < (time.process_time() - begun) / 20
    assert found == [np.array(e.ids, "<u4").tobytes() for e in expected]


def test_crossover_keeps_every_piece():
    r = np.random.default_rng(1)
    lengths = r.integers(1, 60, 200)
    nothing = np.full(200, -1)
    a, b = (packing.best_fit(nothing, lengths, r.permutation(200), 64) for _ in range(2))
    child = packing.crossover(a, b, lengths, 64, r)
    assert (child >= 0).all() and np.bincount(child, lengths).max() <= 64


def made_up_texts(seed, n=120):
    """Made-up prose in two invented languages."""
    r = random.Random(seed)
    kinds = {"aa": ["lamo", "teri", "sonu", "vaké", "mi"], "bb": ["grask", "zwolt", "ptch", "krunz", "tv"]}
    return [(i, " ".join(r.choices(kinds[x], k=r.randint(3, 40))), x) for i, x in enumerate(r.choices(list(kinds), k=n))]


def test_languages_of_held_out_texts(spark):
    known = spark.createDataFrame(made_up_texts(1) + [(900, None, "aa"), (901, "lamo", None)], "doc_id long, text string, lang string")
    filters = language_id.train(known)
    odd = [(500, None, None), (501, "", None), (502, "12 !?", None), (503, "Ω", None)]
    held = [(i + 1000, t.upper(), x) for i, t, x in made_up_texts(2)]
    df = spark.createDataFrame(odd + held, "doc_id long, text string, score string")  # a name that the result uses too
    got = {r["doc_id"]: r for r in language_id.identify(df, filters).collect()}
    assert all(got[i]["lang_pred"] == x for i, _, x in held)
    assert [got[i]["lang_pred"] for i in (500, 501, 502)] == ["und"] * 3 and got[503]["lang_pred"] in ("aa", "bb")
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language_id.keep_identified(df, filters).count() == len(held)


def test_a_rare_language_is_learned_from_a_large_table(spark, monkeypatch):
    """Made-up texts: one in a thousand is in a language and script of its own."""
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 100)
    rare = ["лорин тамек совил", "тамек лорин", "совил тамек лорин дар"]
    rows = made_up_texts(4, 3000) + [(5000 + i, x, "cc") for i, x in enumerate(rare)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language_id.train(df)
    assert sorted(filters.languages) == ["aa", "bb", "cc"] and filters.languages[-1] == "cc"
    assert {r["lang_pred"] for r in language_id.identify(df.where("lang = 'cc'"), filters).collect()} == {"cc"}
    assert language_id.keep_identified(df, filters).count() == len(rows)


def test_language_without_labels(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    df = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language_id.identify(df, language_id.train(nothing)).collect()] == ["und"]


def test_quality_learns_from_whole_texts(spark, monkeypatch):
    """Over all epochs every chunk of a long text is learned from, and no more than a few in one."""
    given, used = {}, []
    monkeypatch.setattr(quality, "fit", lambda *chunks: given.update(zip(("data", "doc", "length", "label"), chunks)))
    text = "".join(f"{i:08d}" for i in range(4_000))
    quality.train(spark.createDataFrame([(1, text, 1), (2, "short", 0)], "doc_id long, text string, quality int"))
    monkeypatch.undo()
    whole, _, length = quality.chunks(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
    rows = [given["data"][i, :given["length"][i]].tobytes() for i in np.flatnonzero(given["length"] > 5)]
    assert sorted(rows) == sorted(c[:n].astype(np.uint8).tobytes() for c, n in zip(whole, length))

    gradients = quality.ByteNetwork.gradients
    monkeypatch.setattr(quality.ByteNetwork, "gradients", lambda net, data, *rest: used.append({c.tobytes() for c in data}) or gradients(net, data, *rest))
    quality.fit(*given.values())
    assert len(set().union(*used)) == len(whole) + 1
    assert all(len(some) <= quality.TRAINING_CHUNKS + 1 for some in used)


def test_quality_of_held_out_texts(spark):
    r = random.Random(3)
    words = lambda: [r.choice(["river", "stone", "quiet", "morning", "walks", "under"]) for _ in range(r.randint(5, 300))]
    good = lambda i: (i, " ".join(words()) + ".", 1)
    bad = lambda i: (i, "### ".join(words()) + "###", 0)
    rows = [(good if i % 2 else bad)(i) for i in range(400)]
    network = quality.train(spark.createDataFrame(rows[:300] + [(990, None, 1), (991, "x", None), (992, "y", 7)], "doc_id long, text string, quality int"))
    df = spark.createDataFrame(rows[300:] + [(999, None, None)], "doc_id long, text string, quality int")
    scored = quality.score_quality(df, network).collect()
    assert sum(x["predicted"] == x["quality"] for x in scored) >= 95
    assert len(scored) == 101 and all(0 <= x["score"] <= 1 for x in scored)
    assert quality.keep_good(df, network).schema == df.schema
    assert quality.train(df.where("doc_id = 999")) is None


def test_chunks_cover_every_byte():
    text = np.arange(5000) % 251
    data, doc, length = quality.chunks(text.astype(np.uint8), np.array([0, 0, 512, 513, 5000]))
    assert np.bincount(doc).tolist() == [1, 1, 1, 10]
    assert {x for x in data[doc == 3].ravel()} - {256} == set(range(251))


def test_gradients_match_differences():
    r = np.random.default_rng(2)
    net = quality.ByteNetwork.random()
    data, doc, length = quality.chunks(r.integers(0, 256, 1500).astype(np.uint8), np.array([0, 600, 1500]))
    label = np.array([1.0, 0.0])

    def loss():
        p = net.probabilities(r_text, offsets)
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))
    r_text, offsets = r.integers(0, 256, 1500).astype(np.uint8), np.array([0, 600, 1500])
    data, doc, length = quality.chunks(r_text, offsets)
    slope = net.gradients(data, doc, length, label)[4]
    for k in range(3):
        net.outer[k] += 1e-2
        up = loss()
        net.outer[k] -= 2e-2
        down = loss()
        net.outer[k] += 1e-2
        assert (up - down) / 2e-2 == pytest.approx(slope[k], abs=2e-3)


PAGE = """<html><body class="with-sidebar"><header><h1>Site</h1><a href=/>Home</a></header><div id="cookie-notice">We use cookies, ok</div>
<div><div class="post"><h2>Title</h2><div class=content><p>One, two  and three &amp; four.<p>Short.<ul><li>item a<li>item b</ul></div></div>
<div class="sidebar"><p>Popular, stuff</p></div><section id=comments><p>Nice, post!</p></section></div><script>"</p>"</script><footer>me</footer></body></html>"""


@pytest.mark.parametrize("source, text", [
    (PAGE, "Title\n\nOne, two and three & four.\n\nShort.\n\nitem a\n\nitem b"),
    ("<nav>menu</nav><article><h1>T</h1><p><b>first<br><p>second &copy</p></article><footer>f", "T\n\nfirst\n\nsecond ©"),
    ("just text, 1 < 2", "just text, 1 < 2"), ("<p>cut off <a href='", "cut off"), ("", ""), ("<!-- open", ""), ("<div>" * 3000 + "deep", "deep")])
def test_main_text(source, text):
    assert html_text.main_text(source) == text


@pytest.mark.parametrize("source, text", [
    ('<div class="content-with-sidebar"><p>All of the text.</p></div>', "All of the text."),
    ('<div class="sidebar"><p>Most of the text, by far.</p></div><p>Rest.</p>', "Most of the text, by far.\n\nRest."),
    ('<article class="post category-social"><p>One.</p></article>', "One."), ('<article class="social"><p>One.</p></article>', "One."),
    ('<article><p>One.</p><section id="discussion"><p>Two.</p></section></article>', "One.\n\nTwo."),
    ('<article><p>One.</p><h2 id="related-work">Related work</h2><h2 id="notices">Notices</h2><p>Two.</p></article>', "One.\n\nRelated work\n\nNotices\n\nTwo."),
    ('<article><p>One.</p></article><section id="comments"><p>A longer comment, with more text.</p></section>', "One."),
    ('<main><article><p>One.</p></article><div id="comments"><article class="comment"><p>Nice, post!</p></article></div></main>', "One.")])
def test_names_alone_never_remove_the_article(source, text):
    assert html_text.main_text(source) == text


LINKS = '<ul><li><a href="/1">First</a><li><a href="/2">Second</a><li><a href="/3">Third</a></ul>'
NAMES = '<p><a href="/a">Ada</a>, <a href="/b">Bo</a>, <a href="/c">Cy</a></p>'


@pytest.mark.parametrize("source, text", [
    ('<form id="aspnetForm"><div class="menu">Menu</div><div><p>All of the text.</p></div></form>', "All of the text."),
    ("<p>A text to read, before a form.</p><form><p>Your name:</p><input></form>", "A text to read, before a form."),
    ('<article class="mt-2 hidden md:block"><p>One.</p></article>', "One."), ('<div title="The hidden life"><p>One.</p></div>', "One."),
    ('<p>One.</p><p hidden>Two.</p><p style="color:red; display: none">Three.</p><div data-hidden="no">Four.</div>', "One.\n\nFour."),
    (f"<article><p>One.</p>{NAMES}<h2>References</h2>{LINKS}</article>", "One.\n\nAda, Bo, Cy\n\nReferences\n\nFirst\n\nSecond\n\nThird"),
    (f"<div>{LINKS}<div><p>{'A long text, in parts. ' * 9}</p></div>{NAMES}<div>Short end.</div><blockquote>Said.</blockquote><ul><li>Item</ul></div>",
     f"{('A long text, in parts. ' * 9).strip()}\n\nAda, Bo, Cy\n\nShort end.\n\nSaid.\n\nItem"),
    (f"<body>{LINKS}<p>One.</p><p>Two.</p></body>", "One.\n\nTwo.")])
def test_nothing_but_boilerplate_is_left_out(source, text):
    assert html_text.main_text(source) == text


def test_malformed_pages_take_linear_time():
    import time
    begun = time.process_time()
    assert html_text.main_text("<b>" * 60_000 + "text" + "</i>" * 140_000 + "<td></td>" * 20_000 + "<br>more " * 20_000)[:4] == "text"
    assert time.process_time() - begun < 5


def test_pages_without_html(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "page_id long, html string")
    assert {tuple(r) for r in html_text.extract_main_text(df).collect()} == {(1, "", 0), (2, "", 0)}


def test_url_verdicts_follow_rules_then_aliases(spark):
    urls = {1: "http://A.example.com/en/1?x#y", 2: "https://www.example.com/en/2", 3: "http://x.net/fr/", 4: "http://x.org/a", 5: "http://y.org/b/", 6: None,
            7: "no scheme", 8: "http://x.com", 9: "http://notnet/fr/", 10: "http://z.org/c"}
    df = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    links = spark.createDataFrame([("http://x.org/a", "https://mid.org/1"), ("http://mid.org/1/", "http://x.net/fr/#top"), ("http://y.org/b", "http://x.net/es/1"),
                                   ("http://y.org/b", "http://shop.com/1"), (None, "http://x.org/a")], "src string, dst string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(df, links).collect()}
    assert got == {1: ("example.com/en/", "block"), 2: ("www.example.com/en/", "allow"), 3: ("net/fr/", "block"), 4: (None, "block"),
                   5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"), 10: (None, "allow")}


def test_aliases_are_judged_by_their_own_path(spark):
    """A path that only begins like a rule's fits no rule, with an alias or without."""
    df = spark.createDataFrame([(1, "http://x.net/fr"), (2, "http://y.org/1"), (3, "http://z.org/2")], "page_id long, url string")
    links = spark.createDataFrame([("http://x.net/fr", "http://y.org/1"), ("http://z.org/2", "http://x.net/fr/")], "src string, dst string")
    verdicts = lambda links: {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(df, links).collect()}
    assert verdicts(links.limit(1)) == {1: "allow", 2: "allow", 3: "allow"}
    assert verdicts(links.where("src LIKE '%z.org%'"))[3] == "block"


def test_links_declared_in_pages(spark):
    page = """<link href='/a?x=1&amp;y=2' rel="canonical"><meta http-equiv=refresh content="0; url=https://b.org/c">"""
    df = spark.createDataFrame([("http://S.org/p/q", page), ("http://t.org", None)], "url string, html string")
    assert {r["dst"] for r in url_filter.declared_links(df).collect()} == {"http://s.org/a?x=1&y=2", "https://b.org/c"}


def test_snapshots_collapse_into_the_longest_conversation(spark):
    """The turns are made up for the test."""
    said = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>")]
    rows = [(c, i, *said[i]) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for i in range(n)]
    rows += [(5, 0, "user", "hello"), (3, 0, "user", "hi"), (6, None, None, None), (None, 0, "user", "lost")]
    got = {r["conv_id"]: r for r in chat_format.render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert sorted(got) == [3, 5, 6] and got[3]["n_turns"] == 3
    assert got[3]["text"].startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n") and got[3]["text"].count("<|im_end|>") == 3
    twice = spark.createDataFrame([(1, 0, None, "hi"), (1, 0, "", "hi"), (1, 0, "unknown", "hi")], "conv_id long, turn long, role string, text string")
    assert [(r["n_turns"], r["text"].count("<|im_end|>")) for r in chat_format.render_conversations(twice).collect()] == [(2, 2)]
    assert got[6]["text"] == "<|im_start|>unknown\n<|im_end|>\n"
