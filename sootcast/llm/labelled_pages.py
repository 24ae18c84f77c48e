"""Labelled pages that teach the main-text model, assembled from common page parts.

The parts are markup patterns of menus, adverts, notices, comments and articles as they
stand on many sites; the filler text means nothing. In an article part, every block of
text begins with the mark.
"""

from __future__ import annotations

import random

MARK = "␟"

#: {w}: a few words; {s}: a sentence; {t}: some sentences.
BEFORE = (
    '<nav><ul><li><a href="/">{w}</a></li><li><a href="/a">{w}</a></li><li><a href="/b">{w}</a></li></ul></nav>',
    '<header><div class="logo">{w}</div><p>{s}</p></header>',
    '<div id="header"><h1><a href="/">{w}</a></h1></div><div class="menu"><a href="/a">{w}</a> <a href="/b">{w}</a></div>',
    '<div class="breadcrumb"><a href="/">{w}</a> &gt; <a href="/c">{w}</a></div>',
    '<div class="ad">{s}</div>', '<div class="advert"><p>{t}</p></div>', '<div class="banner ads">{s}</div>',
    '<div class="cookie-notice"><p>{t}</p><button>{w}</button></div>', '<div id="consent" class="notice">{s}</div>',
    '<form class="search"><label>{w}</label><input name="q"><button>{w}</button></form>',
    '<aside><h3>{w}</h3><p>{t}</p></aside>', '<div class="sidebar"><h2>{w}</h2><ul><li>{s}</li><li>{s}</li></ul></div>',
)
AFTER = (
    '<footer>&copy; {w} &middot; {s}</footer>', '<footer><p>{t}</p><ul><li><a href="/x">{w}</a></li></ul></footer>',
    '<div id="footer"><p>{s}</p></div>', '<div class="footer">&copy; {w}</div>',
    '<section id="comments" class="comments"><h2>{w}</h2><div class="comment"><p>{t}</p></div><div class="comment"><p>{s}</p></div></section>',
    '<ol class="comment-list"><li class="comment"><cite>{w}</cite><p>{t}</p></li><li class="comment"><p>{t}</p></li></ol>',
    '<div class="comments"><article class="comment"><p>{t}</p></article><form><textarea>{w}</textarea></form></div>',
    '<form class="newsletter"><p>{s}</p><label>{w}</label><button>{w}</button></form>',
    '<aside class="related"><h3>{w}</h3><ul><li><a href="/r">{s}</a></li></ul></aside>',
    '<div class="sidebar widget"><p>{t}</p></div>', '<div class="promo sponsored">{s}</div>', '<div class="share social"><a href="/f">{w}</a></div>',
)
#: Clutter that stands between the paragraphs of an article.
WITHIN = ('<div class="ad">{s}</div>', '<aside><p>{t}</p></aside>', '<div class="advert sponsored"><p>{s}</p></div>', '<nav><a href="/n">{w}</a></nav>',
          '<form><label>{w}</label><button>{w}</button></form>', '<div class="notice">{s}</div>', '<footer>{w}</footer>',
          '<section class="comments"><p>{t}</p></section>', '<header class="menu"><a href="/m">{w}</a></header>', "")
PARAGRAPHS = ("<p>+{t}</p>", "<p>+{t}</p>", "<p>+{s}</p>", "<p>+{w}.</p>", "<p>+<b>{s}<br><p>+{t}</p>", "<h2>+{w}</h2>", "<ul><li>+{s}</li><li>+{w}</li></ul>",
              "<ol><li>+{s}</li></ol>", "<blockquote>+{s}</blockquote>", "<table><tr><td>+{w}</td><td>+{w}</td></tr></table>", "<pre>+{s}</pre>",
              '<p>+{s} <a href="/l">{w}</a> {w}</p>', "<div>+{t}</div>", "<figure><figcaption>+{s}</figcaption></figure>", "<h3>+{w}</h3>")
#: What holds an article; {a} stands for its parts.
ARTICLES = ("<article><h1>+{w}</h1>{a}</article>", "<article><header><h1>+{w}</h1></header>{a}</article>", "<main><article><h1>+{s}</h1>{a}</article></main>",
            "<main><h1>+{w}</h1>{a}</main>", '<div class="content"><h1>+{w}</h1>{a}</div>', '<div id="main"><div class="post-body">{a}</div></div>',
            '<div class="article entry-content">{a}</div>', '<div class="post"><h2>+{w}</h2>{a}</div>', "<article>{a}</article>",
            '<section class="story"><h1>+{s}</h1>{a}</section>', "{a}")

_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et dolore magna aliqua".split()


def _words(rng: random.Random, least: int, most: int) -> str:
    return " ".join(rng.choice(_WORDS) for _ in range(rng.randint(least, most)))


def _filled(part: str, rng: random.Random) -> str:
    for slot, text in (("{w}", lambda: _words(rng, 1, 3)), ("{s}", lambda: _words(rng, 4, 14).capitalize() + "."),
                       ("{t}", lambda: " ".join(_words(rng, 3, 18).capitalize() + "." for _ in range(rng.randint(2, 7))))):
        while slot in part:
            part = part.replace(slot, text(), 1)
    return part


def pages(count: int = 300, seed: int = 1) -> list[str]:
    """``count`` pages, the same for the same seed."""
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        parts = [p for _ in range(rng.randint(1, 8)) for p in (rng.choice(PARAGRAPHS), rng.choice(WITHIN) if rng.random() < 0.15 else "")]
        article = rng.choice(ARTICLES).replace("{a}", "".join(parts)).replace("+", MARK)
        body = "".join(rng.sample(BEFORE, rng.randint(0, 4))) + article + "".join(rng.sample(AFTER, rng.randint(0, 4)))
        out.append(_filled(f"<html><head><title>{{s}}</title></head><body>{body}</body></html>", rng))
    return out
