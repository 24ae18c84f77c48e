"""Classifiers by held-out accuracy; URL rules, vectors and main text against plain versions."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from sootcast.llm import language, main_text, near_vectors, quality, toxicity, url_rules

ODD = [None, "", " \n", "...", "12 34", "x" * 5000, "word " * 30_000]
SCHEMA = "doc_id long, text string, lang string, score string, _label string"


def table(spark, texts, langs=None):
    return spark.createDataFrame([(i, t, langs and langs[i], "a", None) for i, t in enumerate(texts)], SCHEMA)


def syllables(rng, parts, n):
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(n))


EN, DE = "th er on an re he in ed nd ha at en es of".split(), "ch ei un sch der ie ge zu ver au st be".split()


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    langs = [rng.choice(["en", "de"]) for _ in range(200)]
    texts = [syllables(rng, EN if k == "en" else DE, 40) for k in langs]
    profiles = language.fit_profiles(table(spark, texts[:100], langs[:100]))
    got = language.identify_language(table(spark, texts[100:] + ODD), profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got[:100]] == langs[100:]
    assert [r.lang_pred for r in got[100:105]] == ["und"] * 5 and all(0 <= r.score <= 1 for r in got)
    assert got[0]["_label"] is None
    none = language.fit_profiles(table(spark, []))
    assert language.identify_language(table(spark, ["text"]), none).first().lang_pred == "und"
    assert language.identify_language(table(spark, []), profiles).count() == 0


def test_rare_languages_get_a_profile(spark):
    rng = random.Random(7)
    texts = [syllables(rng, EN, 10) for _ in range(600)] + [syllables(rng, DE, 40) for _ in range(3)]
    profiles = language.fit_profiles(table(spark, texts, ["en"] * 600 + ["de"] * 3), most=20)
    assert profiles.languages == ["de", "en"]
    assert language.identify_language(table(spark, [syllables(rng, DE, 40)]), profiles).first().lang_pred == "de"


def test_ngram_counts_do_not_depend_on_the_pieces(monkeypatch):
    text = "The quick brown fox, the lazy dog. " * 20
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "_PIECE", 17)
    assert all((a == b).all() for a, b in zip(whole, language.ngram_counts(text)))


def test_toxicity_of_held_out_texts(spark):
    """Made-up insults, some of them disguised."""
    rng = random.Random(2)
    marks = [rng.random() < 0.3 for _ in range(600)]
    texts = [syllables(rng, EN, 30) + (" you " + rng.choice(["grumbold", "snarfle", "BLUNKER!!"]) if m else "") + " " + syllables(rng, EN, 20) for m in marks]
    labels = spark.createDataFrame([(i, 1, int(m)) for i, m in enumerate(marks[:500])] + [(None, 1, 1), (7, 1, None)], "doc_id long, quality int, toxic int")
    lexicon = toxicity.fit_lexicon(table(spark, texts), labels, exceptions=("snarfle pudding",))
    extra = ["a gr0mbo1d grumb01d", "snаrf1e", "the snarfle pudding is good", "snarfles"]
    got = [r.score for r in toxicity.score_toxicity(table(spark, texts[500:] + extra + ODD), lexicon).orderBy("doc_id").collect()]
    assert [s >= 0.3 for s in got[:100]] == marks[500:]
    assert got[100] >= 0.3 and got[101] >= 0.3 and got[102] < 0.3
    assert all(s == min(got) for s in got[104:])
    nothing = toxicity.fit_lexicon(table(spark, texts), labels.limit(0))
    assert toxicity.score_toxicity(table(spark, texts[:1]), nothing).first().score == 0
    assert toxicity.score_toxicity(table(spark, []), lexicon).count() == 0


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    good = [rng.random() < 0.7 for _ in range(500)]
    junk = (lambda: "!! ".join(syllables(rng, EN, 40).upper().split()), lambda: " ".join([syllables(rng, EN, 1)] * 50), lambda: " | ".join(syllables(rng, DE, 40).split()))
    texts = [syllables(rng, rng.choice([EN, DE]), 60) + "." if g else rng.choice(junk)() for g in good]
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good[:400])] + [(None, 1), (9, None)], "doc_id long, quality int")
    model = quality.fit_quality(table(spark, texts), labels)
    got = [r.score for r in quality.score_quality(table(spark, texts[400:] + ODD), model).orderBy("doc_id").collect()]
    assert np.mean([(s >= 0.3) == g for s, g in zip(got, good[400:])]) >= 0.97
    assert got[100] == got[101] == got[102] == pytest.approx((sum(good[:400]) + 1) / 402) and all(0 <= s <= 1 for s in got)
    untrained = quality.fit_quality(table(spark, texts), labels.limit(0))
    assert quality.score_quality(table(spark, texts[:1]), untrained).first().score == 0.5
    assert quality.score_quality(table(spark, []), model).count() == 0


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es", "block"), ("a.net", "", "allow"),
         ("net", "/es", "allow"), (None, "/", "block"), ("x", None, "block")]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
        path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if host and h and p is not None and path.startswith(p) and f".{host}".endswith(f".{h}")]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules_as_by_a_plain_search(spark):
    urls = [None, "", "x", "http://", "HTTP://WWW.Example.COM/en/a?b=/x#y", "https://example.com/en/", "https://badexample.com/en/1", "ftp://sub.example.com/en/x/y",
            "http://net/es", "http://b.net/esx", "http://a.net/es/", "http://a.net", "http://com?x", "://com/#a", "http://a.net:80/es", "http://É.com/", "http://x.com/" + "y/" * 500]
    pages = spark.createDataFrame([(i, u, 1, "z") for i, u in enumerate(urls + urls[:6])], "page_id long, url string, verdict int, n string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [plain_verdict(u) for u in urls + urls[:6]]
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("block", [None, 30])
def test_near_vectors_as_by_all_cosines(spark, monkeypatch, block):
    if block:
        monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 32))
    x = np.concatenate([centres, centres[:30] + 0.3 * rng.standard_normal((30, 32)), centres[:1] + 0.1 * rng.standard_normal((150, 32)), centres[5:8], 3 * centres[5:8]]).astype("f4")
    odd = [None, [0.0] * 32, [math.nan] * 32, [math.inf] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0], []]
    rows = [(i, v, 0) for i, v in enumerate(x.tolist() + odd)]
    got = sorted(near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, links int")).collect())
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = near.sum(axis=1) - 1
    found = np.array([r.n_links for r in got])
    assert (found[: len(x)] <= want).all() and found[: len(x)].sum() >= 0.95 * want.sum()
    assert found[len(x):].tolist() == [0, 0, 0, 0, 0, 1, 1, 0]
    assert {r.component_id for r in got[90:240]} == {0} and all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_calibration_reaches_the_recall():
    """Measured on other pairs than those of the calibration."""
    rng = np.random.default_rng(77)
    for count, dimension in ((10, 2), (1000, 16), (200_000, 64), (3_000_000, 64), (1000, 1)):
        plan = near_vectors.calibrated(count, dimension, 0.9)
        one, other = rng.standard_normal((2, 1500, dimension))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        other -= (other * one).sum(axis=1, keepdims=True) * one
        other = 0.9 * one + math.sqrt(0.19) * other / np.linalg.norm(other, axis=1, keepdims=True) if dimension > 1 else one
        found = 0
        for a, p, b, q in zip(*plan.ends(one), *plan.ends(other)):
            q = dict(zip(b.tolist(), q.tolist()))
            found += sum(abs(x - q.get(e, math.inf)) <= plan.window for e, x in zip(a.tolist(), p.tolist())) >= plan.collisions
        assert found / 1500 >= near_vectors.RECALL - 0.02
    with pytest.raises(ValueError):
        near_vectors.calibrated(10**7, 64, 0.1)


def test_a_lexicon_keeps_every_term_of_enough_weight(spark):
    """6,500 made-up words, each in eleven toxic texts that aren't copies of each other."""
    rng = random.Random(12)
    letters = "bcdfghjkmnpqrtvwxz"
    words = ["".join(rng.choice(letters) for _ in range(9)) for _ in range(6500)]
    toxic = [[] for _ in range(400)]
    for w in words:
        for k in rng.sample(range(400), 11):
            toxic[k].append(w)
    texts = [" ".join(t) for t in toxic] + [syllables(rng, EN, 60) for _ in range(400)]
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(800)], "doc_id long, toxic int")
    terms = toxicity.fit_lexicon(table(spark, texts), labels).terms
    matching = lambda word: {word, *(word[: k + 1] for k in toxicity.STEMS)} & terms.keys()
    assert all(matching(toxicity.folded(w)) for w in words) and len(terms) > 5000


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>No.</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies. Accept them.</div><!-- <p>gone</p> -->
<article><h1>Title &amp; more</h1><p>First&nbsp; <b>bold</b>\n text.<br>Same block.<p>Second.</p><div class="ad">Buy this now.</div><p>5 &lt; 6</p></article>
<aside>See also this.</aside><section class="comments"><p>Nice text. I liked it.</p></section><form><label>Mail</label></form><footer>&copy; me</footer></body></html>"""


def test_main_text_of_odd_and_common_pages(spark):
    chain = main_text.fit_chain()
    pages = [PAGE, None, "", "<p", "<nav><a href=x>Menu</a></nav>", PAGE[: PAGE.index("5 &lt;") + 3], "<article>" + "<p>Word of it.</p>" * 20_000, PAGE]
    rows = spark.createDataFrame([(i, h, "old") for i, h in enumerate(pages)], "page_id long, html string, text string")
    got = [r.text for r in main_text.extract_main_text(rows, chain).orderBy("page_id").collect()]
    want = "Title & more\n\nFirst bold text. Same block.\n\nSecond.\n\n5 < 6"
    assert got[0] == got[7] == want and got[1:5] == ["", "", "", ""] and got[5] == want[:-5] + "5 &"
    assert got[6] == "\n\n".join(["Word of it."] * 20_000)
    assert main_text.extract_main_text(rows.limit(0), chain).count() == 0


def test_an_empty_drawing_hides_no_text():
    texts = lambda html: [b.text for b in main_text.leaf_blocks(html)]
    assert texts('<p>One <svg class="a > b" href="#x" /> two</p><p>Three</p>') == ["One two", "Three"]
    assert texts("<svg/><p>One</p><svg width='9'><title>No</title><path d='M0'/></svg><p>Two</p>") == ["One", "Two"]


#: The markup of a page by one pattern, whose time grows with the square of broken markup.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|noscript|template|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)>|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*(?:>|\Z)", re.S | re.I)


def test_markup_is_read_as_by_one_pattern():
    rng = random.Random(9)
    bits = ["<", ">", '"', "'", "</", "<a ", "<b>", "</b>", '<div class="x y">', "</div>", "<svg ", "<svg/>", "<svg a='>'/>", "</SVG>", "<script>", "<script ", "</script >",
            "<!--", "-->", "<!x", "text ", 'a="b>c"', "/>", "<li>", "</a>", "<script-x>", "<p"]
    for _ in range(5000):
        html = "".join(rng.choice(bits) for _ in range(rng.randint(1, 40)))
        want = [(m.start(), m.end(), bool(m[2]), (m[3] or "").lower(), m[4] or "") for m in MARKUP.finditer(html)]
        assert [tuple(t) for t in main_text.tokens(html)] == want, html


def test_broken_markup_takes_linear_time():
    """A megabyte of each takes about a second; the square of that length would take hours."""
    for bit in ("<script ", '<svg "', '<a "', "<a '\"", "<div>x", "<b><div>", "</b>", "<a <", "<svg '>\""):
        blocks = main_text.leaf_blocks("<p>One</p>" + bit * (1_000_000 // len(bit)))
        assert blocks[0].text == "One"
    assert main_text.leaf_blocks("<i><div>" + "<b>" * 100_000 + "</i>" * 100_000 + "x")[0].text == "x"


def test_decoding_finds_the_best_path():
    """Against all labellings of short pages."""
    from itertools import product

    chain = main_text.fit_chain()
    blocks = main_text.leaf_blocks(PAGE)[:9]
    scores = [sum(chain.weights.get(f, 0.0) for f in main_text.features(b)) for b in blocks]
    value = lambda path: sum(s for s, y in zip(scores, path) if y) + sum(chain.steps[a][b] for a, b in zip(path, path[1:]))
    best = max(product((0, 1), repeat=len(blocks)), key=value)
    assert main_text.main_blocks(blocks, chain) == [b for b, y in zip(blocks, best) if y]
