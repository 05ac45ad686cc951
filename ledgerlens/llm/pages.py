"""The main text of web pages, by scoring the page's tree.

Every block of text gives points to the elements around it: one, one for each
comma, and one for each hundred characters.  An element's points count less the
more of its text is links.  The element with the most points is the article; if
an ``article`` or ``main`` element holds it, that is, with the articles beside it.
Otherwise the elements beside it and beside those around it are kept too, however
short, unless they are mostly links and have few points.

Menus, forms, adverts, comments and the like are left out before: by their tag, or
by a class, id or role that names nothing else but a place, as ``comment-list`` or
``site-footer`` do.  Where only part of a name says so, as in ``related-work``, the
element goes if it is mostly links and a small part of the page, but for articles and
headings in it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.tables import column, nest

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "object", "math", "noembed", "noframes", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_LEFT_OUT = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "fieldset", "audio", "video", "canvas"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "ruby", "rb", "rt", "rp", "img", "wbr", "br", "picture", "source", "nobr",
}
#: Words in a class, id or role that mark something other than the article.
_OTHER = {
    "ad", "ads", "advert", "adverts", "advertisement", "adsense", "sponsor", "sponsored", "promo", "promotion", "banner", "sidebar", "side", "complementary",
    "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar", "header", "masthead", "footer", "contentinfo",
    "comment", "comments", "disqus", "reply", "replies", "respond", "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "dialog",
    "overlay", "newsletter", "subscribe", "subscription", "signup", "login", "search", "share", "sharing", "social", "related", "recommended", "widget",
}
#: Words that only say where or how an element is laid out.
_PLACE = {
    "section", "area", "list", "item", "box", "slot", "bar", "block", "container", "wrapper", "wrap", "inner", "site", "page", "left", "right", "top", "bottom",
}
_REMARKS = {"comment", "comments", "reply", "replies"}
_WITHOUT = {"no", "has", "with", "without"}
_NEVER_BY_NAME = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
#: An element with part of its name in ``_OTHER`` goes from this share of its text
#: in links on, up to this share of the page's text.
_MOSTLY_LINKS = 0.5
_SMALL_PART = 0.25
#: Text with a smaller share in links is part of a page that marks no article.
_FEW_LINKS = 0.3
#: Opening one of these ends an open element of the second set, within the third.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}
_SCOPE = {"article", "main", "section", "div", "td", "th", "li", "dd", "blockquote", "body", "html", "table", "aside", "footer", "header", "form", "nav"}


def _is_other(tag: str, attributes: str) -> bool | None:
    """Whether an element is left out; None if its links and length have to tell."""
    if tag in _LEFT_OUT:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if _HIDDEN.search(attributes):
        return True
    if tag in _NEVER_BY_NAME and tag != "article":
        return False
    other: bool | None = False
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            words = set(re.findall(r"[^\W\d_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()))
            named = words - _PLACE
            if named and named <= (_REMARKS if tag == "article" else _OTHER):
                return True
            if tag != "article" and words & _OTHER and not words & _WITHOUT:
                other = None
    return other


class Page:
    """Elements (``tag``, ``parent``) and blocks of text (element, text, characters
    in links), without those left out."""

    def __init__(self, source: str):
        self.tag, self.parent = ["#page"], [-1]
        self.blocks: list[tuple[int, str, int]] = []
        doubtful: set[int] = set()
        stack: list[tuple[str, int, bool]] = [("#page", 0, False)]  # tag, nearest block element, left out
        parts: list[str] = []
        links = linked = 0
        owner = at = 0

        def flush() -> None:
            nonlocal linked
            text = " ".join("".join(parts).split())
            if text:
                self.blocks.append((owner, text, linked))
            parts.clear()
            linked = 0

        def close(depth: int) -> None:
            nonlocal links
            if any(tag not in _INLINE for tag, *_ in stack[depth:]):
                flush()
            links -= sum(tag == "a" for tag, *_ in stack[depth:])
            del stack[depth:]

        def add(text: str) -> None:
            nonlocal owner, linked
            if text and not stack[-1][2]:
                text = html.unescape(text)
                owner = stack[-1][1]
                parts.append(text)
                linked += len(text.strip()) if links else 0

        while found := _TOKEN.search(source, at):
            add(source[at : found.start()])
            at = found.end()
            tag = (found[2] or found[5] or "").lower()
            if not tag:
                continue
            if found[1] or found[4]:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == tag:
                        close(depth)
                        break
                    if tag in _INLINE and stack[depth][0] not in _INLINE:
                        break
                continue
            if tag in _RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
                at = end.end() if end else len(source)
                continue
            if tag not in _INLINE:
                ended, within = _ENDS.get(tag, ({"p"}, _SCOPE))
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] in ended:
                        close(depth)
                        break
                    if stack[depth][0] in within:
                        break
                flush()
            if tag in _VOID:
                parts.append(" " if tag == "br" else "")
                continue
            other = _is_other(tag, found[3] or found[6] or "")
            left_out = stack[-1][2] or bool(other)
            element = stack[-1][1]
            if tag not in _INLINE:
                self.tag.append(tag)
                self.parent.append(element)
                element = len(self.tag) - 1
                if other is None:
                    doubtful.add(element)
            links += tag == "a"
            stack.append((tag, element, left_out))
        add(source[at:])
        flush()
        if doubtful:
            self._leave_out_links(doubtful)

    def _leave_out_links(self, doubtful: set[int]) -> None:
        length, linked = self._lengths()
        gone = {e for e in doubtful if linked[e] >= _MOSTLY_LINKS * length[e] and length[e] <= _SMALL_PART * length[0]}
        # Articles and headings stay, as a headline is often a link of its own.
        first = lambda element: next((up for up in self.above(element) if up in gone or self.tag[up] in _NEVER_BY_NAME), 0)
        self.blocks = [block for block in self.blocks if first(block[0]) not in gone]

    def _lengths(self) -> tuple[list[int], list[int]]:
        """Characters of each element's text, and those of them in links."""
        length, linked = ([0] * len(self.tag) for _ in range(2))
        for element, text, in_links in self.blocks:
            for up in self.above(element):
                length[up] += len(text)
                linked[up] += in_links
        return length, linked

    def above(self, element: int) -> Iterator[int]:
        while element >= 0:
            yield element
            element = self.parent[element]

    def main_blocks(self) -> list[str]:
        points = [0.0] * len(self.tag)
        length, linked = self._lengths()
        for element, text, _ in self.blocks:
            own = 1 + text.count(",") + len(text) / 100
            text_element = self.tag[element] in ("p", "li", "pre", "td", "blockquote", "dd", "h1", "h2", "h3", "h4", "h5", "h6")
            for level, up in enumerate(self.above(element)):
                # The element around a paragraph gets all its points, the next half, then ever less.
                if not text_element or level:
                    points[up] += own / max(1, 2 * (level - text_element))
        if not self.blocks:
            return []
        score = [p * (1 - k / max(n, 1)) for p, n, k in zip(points, length, linked)]
        best = max(range(len(score)), key=lambda e: (score[e], -e))
        few_links = lambda e: linked[e] < _FEW_LINKS * length[e]
        for up in self.above(best):
            if self.tag[up] in ("article", "main"):
                beside = {e for e, tag in enumerate(self.tag) if tag == "article" == self.tag[up] and self.parent[e] == self.parent[up] and few_links(e)}
                return [text for element, text, _ in self.blocks if not (beside | {up}).isdisjoint(self.above(element))]
        around = set(self.above(best))

        def belongs(element: int, text: str, in_links: int) -> bool:
            if element in around:
                return element == best or in_links < _FEW_LINKS * len(text)
            # The outermost element that does not hold the best one.
            branch = next(up for up in self.above(element) if self.parent[up] in around)
            return self.parent[branch] == best or best in self.above(element) or few_links(branch) or score[branch] >= 0.2 * score[best]

        return [text for element, text, in_links in self.blocks if belongs(element, text, in_links)]


def main_text(source: str | None) -> str:
    """Blocks of the article in page order, joined by line breaks."""
    return "\n".join(Page(source).main_blocks()) if source else ""


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The pages with their html replaced by ``text``.  A null or empty page has an
    empty text.  A column that is named ``text`` already is replaced."""
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    rows = nest(pages.select(*[column(c) for c in (*kept, html_col)]), html_col).withColumnRenamed("text", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts], ["row", "text"])

    found = rows.mapInArrow(run, StructType([rows.schema["row"]]).add("text", "string"))
    return found.select(*[F.col("row").getField(c).alias(c) for c in kept], "text")
