"""Extract the main text of web pages with a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks, the stretches of text between block
tags. Each block has features of its ancestors (tags, words of their class, id and role)
and of its text; the chain's transitions say how main and other blocks follow each other.
The model is trained on labelled pages and decoded by Viterbi's algorithm.

A null or empty page, and one without main text, give an empty text. Broken and cut-off
markup is read as far as it goes; pages of any length are read whole. Repeated rows are
read each. An empty table gives an empty result. All other columns are kept, but for one
with the result's name, which is replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from sootcast.llm import labelled_pages
from sootcast.llm.store import with_field
from sootcast.session import ship_package

#: Tags whose text belongs to the running block; every other tag begins a new one.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags that end when the next of the same group begins.
SIBLINGS = ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"})

#: Elements whose content is no text of the page.
_SKIPPED = re.compile(r"<(script|style|noscript|template|svg|iframe|object)\b", re.I)
_END_TAGS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in "script style noscript template svg iframe object".split()}
_TAG = re.compile(r"<(/?)([a-z][a-z0-9:-]*)", re.I)
_OTHER = re.compile(r"<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*(?:>|\Z)", re.I)  # declarations, and tags cut off or with open quotes
_QUOTE_OR_END = re.compile("[>\"']")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile("[a-z]{2,}")


class Block(NamedTuple):
    text: str
    leaf: str  # the innermost tag
    tags: frozenset[str]
    names: frozenset[str]
    linked: int  # characters inside links


class Token(NamedTuple):
    """A piece of markup: a tag, or with an empty name anything that is no text."""

    start: int
    end: int
    closing: bool = False
    tag: str = ""
    attributes: str = ""


def tokens(html: str) -> Iterator[Token]:
    """The page's markup in order. Every stretch is searched a fixed number of times, however broken it is."""
    last, next_sign, ends = html.rfind(">"), -1, {}

    def sign_from(at: int) -> int:
        found = _QUOTE_OR_END.search(html, at)
        return found.start() if found else len(html)

    def tag_end(at: int) -> int:
        """Where the tag ends, not counting ">" in quotes; 0 if it doesn't. That follows from the next quote or ">" alone, so it is kept."""
        nonlocal next_sign
        if next_sign < at:
            next_sign = sign_from(at)
        sign, passed = next_sign, []
        while sign not in ends:
            passed.append(sign)
            if sign == len(html) or html[sign] == ">":
                ends[sign] = sign + 1 if sign < len(html) else 0
            elif (quoted := html.find(html[sign], sign + 1)) < 0:
                ends[sign] = 0
            else:
                sign = sign_from(quoted + 1)
        ends.update(dict.fromkeys(passed, ends[sign]))
        return ends[sign]

    at = html.find("<")
    while at >= 0:
        found = None
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            found = Token(at, end + 3 if end >= 0 else len(html))
        elif name := _SKIPPED.match(html, at):
            tag = name[1].lower()
            if tag == "svg" and (end := tag_end(at)) and html[end - 2] == "/":  # an empty drawing has no end tag
                found = Token(at, end)
            elif last >= name.end():
                end = _END_TAGS[tag].search(html, html.find(">", name.end()) + 1)
                found = Token(at, end.end() if end else len(html))
        if not found and (name := _TAG.match(html, at)) and (end := tag_end(name.end())):
            found = Token(at, end, bool(name[1]), name[2].lower(), html[name.end(): end - 1])
        if not found and (other := _OTHER.match(html, at)):
            found = Token(at, other.end())
        if found:
            yield found
        at = html.find("<", found.end if found else at + 1)


class _Element:
    """An open element that begins a block, with all tags and names around its text."""

    def __init__(self, tag: str, names: frozenset[str], around: _Element | None):
        self.tag = tag
        self.inline: list[str] = []  # tags open inside it, in order
        self.counts: Counter[str] = Counter()  # and how many of each
        self.tags, self.names = (around.tags, around.names) if around else (frozenset(), frozenset())
        if tag and tag not in self.tags:
            self.tags |= {tag}
        if not names <= self.names:
            self.names |= names


def leaf_blocks(html: str | None) -> list[Block]:
    """The page's blocks of text in order, with character references decoded and white space collapsed."""
    blocks: list[Block] = []
    stack = [_Element("", frozenset(), None)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = 0
    html = html or ""

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, stack[-1].tag, stack[-1].tags, stack[-1].names, linked))
        parts.clear()
        linked = 0

    def leave() -> str:
        """Close the innermost element that begins a block."""
        element = stack.pop()
        opened[element.tag] -= 1
        opened.subtract(element.counts)
        return element.tag

    at = 0
    for token in tokens(html):
        if token.start > at:
            parts.append(html[at: token.start])
            linked += (token.start - at) * (opened["a"] > 0)
        at, tag = token.end, token.tag
        if not tag:
            continue
        if tag not in INLINE:
            close()
        elif tag == "br":
            parts.append(" ")
        if token.closing:
            if tag in INLINE:
                last = "" if stack[-1].counts[tag] else tag
                while last != tag:
                    last = stack[-1].inline.pop()
                    stack[-1].counts[last] -= 1
                    opened[last] -= 1
            elif opened[tag]:
                while leave() != tag:
                    pass
        elif tag not in VOID:
            opened[tag] += 1
            if tag in INLINE:
                stack[-1].inline.append(tag)
                stack[-1].counts[tag] += 1
                continue
            for group in SIBLINGS:
                if (tag in group or group == {"p"}) and stack[-1].tag in group:
                    leave()
            found = "".join(" ".join(x) for x in _NAMES.findall(token.attributes)).lower() if "=" in token.attributes else ""
            stack.append(_Element(tag, frozenset(_WORD.findall(found)), stack[-1]))
    parts.append(html[at:])
    close()
    return blocks


def features(block: Block) -> set[str]:
    """Names of the block's features."""
    words = block.text.count(" ") + 1
    size = "1-3" if words < 4 else "4-15" if words < 16 else "16-"
    found = {f"tag {t}" for t in block.tags if t not in ("html", "body")} | {f"name {n}" for n in block.names}
    found |= {f"leaf {block.leaf}", f"words {size}", "all"}
    if 2 * block.linked > len(block.text):
        found.add("mostly links")
    if block.text[-1] in ".!?:;\"'”»":
        found.add("ends a sentence")
    if "©" in block.text:
        found.add("copyright sign")
    return found


class Chain(NamedTuple):
    weights: dict[str, float]  # of each feature, for main text against other text
    steps: tuple[tuple[float, float], tuple[float, float]]  # from other (0) or main (1) to other or main


def main_blocks(blocks: list[Block], chain: Chain) -> list[Block]:
    """The blocks labelled as main text on the most likely path."""
    (other, begin), (leave, stay) = chain.steps
    a, b, back = 0.0, 0.0, []
    for k, block in enumerate(blocks):
        score = sum(chain.weights.get(f, 0.0) for f in features(block))
        if k:
            back.append((b + leave > a + other, b + stay >= a + begin))
            a, b = max(a + other, b + leave), max(a + begin, b + stay)
        b += score
    if not blocks:
        return []
    label = b > a
    labels = [label]
    for from_other, from_main in reversed(back):
        label = from_main if label else from_other
        labels.append(label)
    return [block for block, main in zip(blocks, reversed(labels)) if main]


def fit_chain(pages: list[str] | None = None, rounds: int = 250, ridge: float = 0.02) -> Chain:
    """Maximise the regularised likelihood of the labelled pages' blocks, by Adam over exact gradients.

    In a labelled page, the text of every main block begins with ``labelled_pages.MARK``;
    without ``pages``, the assembled ones are used.
    """
    sequences = [s for s in map(leaf_blocks, labelled_pages.pages() if pages is None else pages) if s]
    mark = labelled_pages.MARK
    found = [[features(b._replace(text=b.text.lstrip(mark) or ".")) for b in s] for s in sequences]
    names = {f: k for k, f in enumerate(sorted({f for s in found for fs in s for f in fs}))}
    n, longest = len(sequences), max(map(len, sequences))
    x = np.zeros((longest, n, len(names)))
    y, inside = np.zeros((longest, n), dtype=int), np.zeros((longest, n), dtype=bool)
    for k, s in enumerate(sequences):
        for t, block in enumerate(s):
            x[t, k, [names[f] for f in found[k][t]]] = 1
            y[t, k], inside[t, k] = block.text.startswith(mark), True
    pairs = inside[1:]
    seen = np.array([[(pairs & (y[:-1] == i) & (y[1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    theta, first, second = np.zeros(len(names) + 4), 0.0, 0.0
    for step in range(1, rounds + 1):
        steps, scores = theta[-4:].reshape(2, 2), np.stack([np.zeros((longest, n)), x @ theta[:-4]], axis=-1)
        forward, backward = np.zeros((longest, n, 2)), np.zeros((longest, n, 2))
        forward[0] = scores[0]
        for t in range(1, longest):
            moved = np.logaddexp.reduce(forward[t - 1][:, :, None] + steps, axis=1) + scores[t]
            forward[t] = np.where(inside[t][:, None], moved, forward[t - 1])
        total = np.logaddexp.reduce(forward[-1], axis=1)
        for t in range(longest - 2, -1, -1):
            moved = np.logaddexp.reduce(steps + (scores[t + 1] + backward[t + 1])[:, None, :], axis=2)
            backward[t] = np.where(inside[t + 1][:, None], moved, 0.0)
        main = np.exp(forward[..., 1] + backward[..., 1] - total) * inside
        both = np.exp(forward[:-1, :, :, None] + steps + (scores[1:] + backward[1:])[:, :, None, :] - total[None, :, None, None])
        expected = (both * pairs[..., None, None]).sum(axis=(0, 1))
        gradient = np.concatenate([np.tensordot(main - y * inside, x, axes=2), (expected - seen).ravel()]) / n + ridge * theta / 10
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta = theta - 0.15 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Chain({f: float(theta[k]) for f, k in names.items()}, tuple(map(tuple, theta[-4:].reshape(2, 2).tolist())))


def extract_main_text(pages: DataFrame, chain: Chain, text_column: str = "text", html_column: str = "html") -> DataFrame:
    """``pages`` with the main text in place of the markup: its blocks in order, joined by blank lines."""
    pages = pages.drop(*({text_column} - {html_column}))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows = batch.slice(k, 500)
                texts = ["\n\n".join(b.text for b in main_blocks(leaf_blocks(h), chain)) for h in rows[html_column].to_pylist()]
                kept = [name for name in rows.schema.names if name != html_column]
                yield pa.RecordBatch.from_arrays([*(rows[name] for name in kept), pa.array(texts, pa.string())], [*kept, text_column])

    ship_package(pages.sparkSession)
    return pages.mapInArrow(extracted, with_field(pages.drop(html_column), text_column, StringType()))
