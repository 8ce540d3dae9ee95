"""Main text of web pages by scoring the element tree.

Menus, adverts and the like are left out first, by element and by the names in their
class, id and role.  A name alone never removes an article or most of a page's
paragraphs, and a form with most of the text is no form to fill in.  Then every paragraph
passes points for its length and commas to the elements around it, fewer the further up,
and an element's points are discounted by the share of its text that is links.  The best
container is kept with all of its siblings but lists of links.  Inside an article nothing
more is left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crystalsieve.llm.arrow_text import slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp template".split())
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split())
HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks of prose, which are no lists of links even if they hold nothing else.
PROSE = HEADING | frozenset("p blockquote article main".split())
#: Elements that never belong to an article.
BOILERPLATE_TAGS = frozenset("""head script style noscript template nav aside footer button select textarea iframe object svg canvas
    video audio menu dialog search input label datalist map""".split())
#: Names in class, id or role that mark what surrounds an article, alone or joined with each other as in "cookie-notice".
BOILERPLATE_WORDS = frozenset("""ad ads adbox advert adverts advertisement advertising adsense sponsor sponsored promo promotion promoted banner
    cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup signin login paywall sidebar
    rail widget widgets menu nav navbar navigation breadcrumb breadcrumbs pagination pager header masthead topbar footer comment comments
    commentlist disqus respond reply replies discussion share sharing social related recommended recommendations trending toolbar skip
    copyright contentinfo complementary dialog search""".split())
#: An open element that a new one ends, and the elements at which the search for it stops.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Elements that a paragraph's points reach, from itself upwards, with their shares.
SHARES = (1.0, 1.0, 0.5, 1 / 3, 0.25, 0.2)

_TOKEN = re.compile(r"""<!--(?:(?s:.*?)-->|(?s:.*)\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""", re.X)
_ATTRIBUTE = re.compile(r"""([^\s"'/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Page:
    """Elements in page order with their parents, and runs of text with the block each belongs to."""

    def __init__(self, source: str):
        self.tag, self.parent, self.last, self.noise, self.named = ["#root"], [0], [0], [False], [frozenset()]
        self.block = [0]  # the nearest element around each, or itself, that isn't inline
        self.open = Counter(self.tag)
        self.runs: list[tuple[int, int, str]] = []
        open_, block, at = [0], 0, 0
        while at < len(source):
            token = _TOKEN.search(source, at)
            end = token.start() if token else len(source)
            if end > at:
                self.runs.append((open_[-1], block, html.unescape(source[at:end])))
            if not token:
                break
            at = token.end()
            tag = (token[2] or token[5] or "").lower()
            if not tag or (token[5] and token[0][-1] != ">"):  # a comment, or cut off inside a tag
                continue
            if tag in BLOCK:
                block += 1
            if token[1] or token[4]:
                if self.open[tag]:
                    while self.tag[open_[-1]] != tag:
                        self._close(open_)
                    self._close(open_)
                continue
            ended, stop = ENDED_BY.get(tag, ({"p"}, {"button", "table", "td", "th", "li", "object"}) if tag in BLOCK else ((), ()))
            for depth in range(len(open_) - 1, 0, -1) if any(self.open[t] for t in ended) else ():
                name = self.tag[open_[depth]]
                if name in ended:
                    while len(open_) > depth:
                        self._close(open_)
                    break
                if name in stop or ended == {"p"} and name in BLOCK:
                    break
            if tag == "br":
                self.runs.append((open_[-1], block, " "))
            if tag in VOID:
                continue
            self.tag.append(tag)
            self.parent.append(open_[-1])
            self.last.append(0)
            attributes = token[3] or token[6] or ""
            hidden, named = self._described(attributes) if attributes else (False, frozenset())
            self.noise.append(tag in BOILERPLATE_TAGS or hidden)
            self.named.append(named)
            self.block.append(len(self.tag) - 1 if tag in BLOCK else self.block[open_[-1]])
            self.open[tag] += 1
            open_.append(len(self.tag) - 1)
            if tag in RAW:
                close = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(source, at)
                at = close.end() if close else len(source)
                self._close(open_)
        while open_:
            self._close(open_)

    def _close(self, open_: list[int]) -> None:
        self.open[self.tag[open_[-1]]] -= 1
        self.last[open_.pop()] = len(self.tag) - 1

    @staticmethod
    def _described(attributes: str) -> tuple[bool, frozenset[str]]:
        """Whether an element is hidden, and which of class, id and role hold a name made of boilerplate words only."""
        hidden, found = False, set()
        for m in _ATTRIBUTE.finditer(attributes):
            name, value = m[1].lower(), m[2] or m[3] or m[4] or ""
            if name in ("class", "id", "role"):
                for part in value.split():
                    words = _WORD.findall(part)
                    if words and all(w.lower() in BOILERPLATE_WORDS for w in words):
                        found.add(name)
            elif name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and _INVISIBLE.search(value):
                hidden = True
        return hidden, frozenset(found)


def _marked_by_name(page: _Page) -> list[bool]:
    """Whether the names of each element mark it as boilerplate.

    Ids of headings, and of sections inside an article, are anchors named after their
    title and don't count.  An element with most of the page's paragraph text stays,
    unless an article or main element apart from it has text too.
    """
    tag, parent, count = page.tag, page.parent, len(page.tag)
    whole = "article" if "article" in tag else "main"
    inside, prose = [t == whole for t in tag], [t == "p" for t in tag]
    gone = page.noise[:]
    named = [False] * count
    for n in range(1, count):
        up = parent[n]
        inside[n] |= inside[up]
        gone[n] |= gone[up]
        prose[n] |= prose[up]
        anchor = tag[n] in HEADING or tag[n] == "section" and inside[n]
        named[n] = bool(page.named[n] - {"id"} if anchor else page.named[n])
    if not any(named):
        return named
    size = [0] * count
    for node, _, text in page.runs:
        if prose[node] and not gone[node]:
            size[node] += len(text.strip())
    for n in range(count - 1, 0, -1):
        size[parent[n]] += size[n]
    articles = [n for n in range(1, count) if tag[n] in ("article", "main") and not named[n] and size[n]]
    for n in range(1, count):
        if named[n] and 2 * size[n] > size[0]:
            named[n] = any(a > page.last[n] or page.last[a] < n for a in articles)
    return named


def main_text(source: str) -> str:
    """Blocks of the article in page order, joined by empty lines; white space inside a block is one space."""
    page = _Page(source)
    count, tag, parent = len(page.tag), page.tag, page.parent
    named = _marked_by_name(page)
    article = [t in ("article", "main") and not n for t, n in zip(tag, page.noise)]
    holds = [a and not n for a, n in zip(article, named)]
    for n in range(count - 1, 0, -1):
        holds[parent[n]] |= holds[n]
    out, inside, link = [False] * count, article[:], [t == "a" for t in tag]
    for n in range(1, count):
        up = parent[n]
        inside[n] |= inside[up]
        link[n] |= link[up]
        marked = page.noise[n] or named[n] and not article[n] or tag[n] == "header" and not inside[n]
        out[n] = out[up] or marked and not holds[n] and tag[n] not in ("html", "body")

    size = [0] * count
    for node, _, text in page.runs:
        size[node] += 0 if out[node] else len(text.strip())
    for n in range(count - 1, 0, -1):
        size[parent[n]] += size[n]
    for n in range(1, count):
        if tag[n] == "form" and not holds[n] and 2 * size[n] <= size[0]:
            out[n:page.last[n] + 1] = [True] * (page.last[n] + 1 - n)

    blocks: dict[int, list[tuple[int, str]]] = {}
    for node, block, text in page.runs:
        if not out[node]:
            blocks.setdefault(block, []).append((node, text))
    length, linked, points = [0] * count, [0] * count, [0.0] * count
    links = [int(t == "a" and not o) for t, o in zip(tag, out)]
    clean: list[tuple[int, str]] = []
    for runs in blocks.values():
        text = " ".join("".join(t for _, t in runs).split())
        if not text:
            continue
        owner = page.block[next(n for n, t in runs if t.strip())]
        for n, t in runs:
            length[n] += len(t.strip())
            linked[n] += len(t.strip()) * link[n]
        clean.append((owner, text))
        worth, n = 1 + text.count(",") + min(len(text) / 100, 3), owner
        for place, share in enumerate(SHARES):
            if place or tag[n] not in ("p", "li", "pre", "td", "th", "dd", "dt", "blockquote", *HEADING):
                points[n] += worth * share
            if n == 0:
                break
            n = parent[n]
    if not clean:
        return ""
    for n in range(count - 1, 0, -1):
        for total in (length, linked, links):
            total[parent[n]] += total[n]
    density = [b / a if a else 0.0 for a, b in zip(length, linked)]
    best = max(range(count), key=lambda n: points[n] * (1 - density[n]))

    whole, n = 0, best
    while n:  # the outermost article around the best container, or else the main element
        if article[n] and (not whole or tag[n] == "article" or tag[whole] == "main"):
            whole = n
        n = parent[n]
    while not whole and best and length[parent[best]] == length[best]:  # alone in what surrounds it
        best = parent[best]
    # Without an article, menus can lie beside the best container, or in it if that is the whole page.
    beside = not whole and tag[best] not in ("#root", "html", "body")
    kept, listed = [False] * count, [False] * count
    for n in range(count):
        up = parent[n]
        kept[n] = n == (whole or best) or n > 0 and (kept[up] or beside and up == parent[best])
        menu = links[n] >= 3 and density[n] > 0.8 and tag[n] in BLOCK and tag[n] not in PROSE
        listed[n] = not whole and (listed[up] or menu and n != best and (up == parent[best] or not beside))
    return "\n\n".join(text for owner, text in clean if kept[owner] and not listed[owner])


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without ``html_col``, plus text and n_chars, its length in code points.

    A null or empty page has an empty text.  Columns of ``pages`` with those names are replaced.
    """
    found = StructType().add("text", "string").add("n_chars", "long")
    keys = [f for f in pages.schema.fields if f.name not in (html_col, *found.names)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col):
            texts = [main_text(source or "") for source in batch.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in keys], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[*[f.name for f in keys], *found.names])
    return pages.mapInArrow(run, StructType([*keys, *found.fields]))
