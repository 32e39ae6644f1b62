"""The main text of web pages, by composite text density.

Every node of a page's element tree gets a density: characters per tag, raised
or lowered by how much of it is links.  The sum of its children's densities
tells how much dense text a node gathers; the node with the largest sum is the
core of the article.  The lowest density on the way from it up to the body is
the threshold that neighbouring parts must reach to belong to the article too.
Parts whose class, id or role names them as surroundings are left out first,
unless they hold the article.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never running text.
DROPPED = frozenset(
    "script style noscript template svg math canvas iframe object video audio map head title "
    "nav footer aside button select textarea input label dialog menu".split()
)
#: Words that mark an element's class, id or role as surroundings of the article.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|side|aside|widget|footer|"
    r"masthead|comments?|commentlist|disqus|replies|respond|cookies?|consent|notice|popup|modal|overlay|newsletter|subscribe|"
    r"signup|login|share|sharing|social|related|recommended|recirc|pagination|pager|toolbar|search|skip|contentinfo|"
    r"complementary|navigation)(?:$|[\s_-])",
    re.I,
)
#: Elements that mostly surround the article, but may also hold the whole page.
DOUBTFUL = frozenset({"form"})
#: A part named as surroundings is read all the same if it has this many times the text outside such parts.
OUTWEIGHS = 4
#: Elements that may stand in a page's head; any other ends it.
HEAD_CONTENT = frozenset("head html base link meta noscript script style template title".split())
#: Elements that never have content or an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A new element of the first kind ends an open one of the second.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
SCOPES = frozenset("ul ol dl table div section article main body blockquote".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|noscript|template|textarea|svg|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VALUES = re.compile(r"\"[^\"]*\"|'[^']*'")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.I)
_STYLED_AWAY = re.compile(r"\bstyle\s*=\s*(?:\"[^\"]*?display\s*:\s*none|'[^']*?display\s*:\s*none|display:none)", re.I)
#: A part of an article with at least so many links, which hold most of its text, is a menu.
MENU_LINKS = 3


def _is_hidden(attributes: str) -> bool:
    return bool(_HIDDEN.search(_VALUES.sub("''", attributes)) or _STYLED_AWAY.search(attributes))


class Page:
    """A page's elements in page order: names, parents, and pieces of text with their block."""

    def __init__(self, source: str):
        self.names, self.parents, self.dropped, self.named = ["body"], [-1], [False], [False]
        self.texts: list[tuple[int, int, str]] = []
        self.block = 0
        # The elements that are open, and for each name (and for scopes) at which depths they stand.
        open_nodes, self.depths = [0], {}
        at = 0
        for token in _TOKEN.finditer(source):
            if token.start() > at:
                self._text(open_nodes[-1], source[at : token.start()])
            at = token.end()
            name = token[3]
            if not name:
                continue
            name = name.lower()
            if name not in INLINE:
                self.block += 1
            if not token[2] and name not in HEAD_CONTENT and self.names[open_nodes[-1]] == "head":
                self._end(open_nodes, len(open_nodes) - 1)
            if token[2]:
                self._close(open_nodes, name)
            elif name == "br":
                self._text(open_nodes[-1], " ")
            elif name not in VOID and name not in ("html", "body"):
                self._open(open_nodes, name, token[4])
        if at < len(source):
            self._text(open_nodes[-1], source[at:])
        if any(self.named):
            self._drop_surroundings()

    def _text(self, node: int, text: str) -> None:
        if not self.dropped[node]:
            self.texts.append((node, self.block, html.unescape(text) if "&" in text else text))

    def _open(self, open_nodes: list[int], name: str, attributes: str) -> None:
        if name not in INLINE:
            ended = max(map(self._innermost, CLOSED_BY.get(name, ("p",))))
            if ended > self._innermost(SCOPES):
                self._end(open_nodes, ended)
        parent = open_nodes[-1]
        drop = self.dropped[parent] or name in DROPPED or (name == "header" and not (self.depths.get("article") or self.depths.get("main")))
        named = name in DOUBTFUL and not drop
        if attributes and not drop:
            drop = name not in ("article", "main") and _is_hidden(attributes)
            named = not drop and (named or any(SURROUNDINGS.search(a or b or c) for a, b, c in _NAMES.findall(attributes)))
        self.named.append(named)
        self.names.append(name)
        self.parents.append(parent)
        self.dropped.append(drop)
        for key in (name, SCOPES) if name in SCOPES else (name,):
            self.depths.setdefault(key, []).append(len(open_nodes))
        open_nodes.append(len(self.names) - 1)

    def _innermost(self, name: str | frozenset) -> int:
        """Depth of the innermost open element of this name, or 0."""
        depths = self.depths.get(name)
        return depths[-1] if depths else 0

    def _end(self, open_nodes: list[int], depth: int) -> None:
        """End the open elements from ``depth`` on."""
        while len(open_nodes) > depth:
            name = self.names[open_nodes.pop()]
            for key in (name, SCOPES) if name in SCOPES else (name,):
                self.depths[key].pop()

    def _drop_surroundings(self) -> None:
        """Drop the elements named as surroundings that hold neither an article nor most of the text."""
        n = len(self.names)
        size, holds = [0] * n, [False] * n
        for node, _, text in self.texts:
            size[node] += len(text.strip())
        for i in range(n - 1, 0, -1):
            if self.names[i] == "a":
                size[i] = 0
            p = self.parents[i]
            size[p] += size[i]
            # An article that is itself named so may be a comment.
            article = self.names[i] == "main" or (self.names[i] == "article" and not self.named[i])
            holds[p] |= holds[i] or (article and not self.dropped[i])
        doubtful = [self.named[i] and not holds[i] and self.names[i] not in ("article", "main") for i in range(n)]
        # The nearest doubtful element around each element, and the text outside of those within each.
        around, plain = [0] * n, size[:]
        for i in range(1, n):
            p = self.parents[i]
            around[i] = p if doubtful[p] else around[p]
            if doubtful[i]:
                plain[around[i]] -= size[i]
        for i in range(1, n):
            if doubtful[i] and not self.dropped[self.parents[i]]:
                if size[i] > OUTWEIGHS * plain[around[i]]:
                    plain[i] += plain[around[i]]
                else:
                    self.dropped[i] = True
            self.dropped[i] |= self.dropped[self.parents[i]]
        self.texts = [t for t in self.texts if not self.dropped[t[0]]]

    def _close(self, open_nodes: list[int], name: str) -> None:
        depth = self._innermost(name)
        if depth and (name not in INLINE or depth > self._innermost(SCOPES)):
            self._end(open_nodes, depth)

    def densities(self) -> tuple[list[float], list[float], list[bool]]:
        """Each node's composite density, the sum of its children's, and whether it is hardly more than links."""
        n = len(self.names)
        chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
        for node, _, text in self.texts:
            chars[node] += len(text.strip())
        for i in range(n - 1, 0, -1):
            if self.names[i] == "a":
                link_chars[i], link_tags[i] = chars[i], link_tags[i] + 1
            if not self.dropped[i]:
                p = self.parents[i]
                chars[p] += chars[i]
                tags[p] += tags[i] + 1
                link_chars[p] += link_chars[i]
                link_tags[p] += link_tags[i]
        page_links = link_chars[0] / max(1, chars[0])
        density, sums = [0.0] * n, [0.0] * n
        for i in range(n - 1, -1, -1):
            c = chars[i]
            if c and not self.dropped[i]:
                t, lc, lt = max(1, tags[i]), max(1, link_chars[i]), max(1, link_tags[i])
                base = math.log(c / max(1, c - link_chars[i]) * link_chars[i] + page_links * c + math.e)
                density[i] = c / t * max(0.0, math.log(max(1.0, c / lc * t / lt)) / math.log(max(base, 1.0) + 1.0))
                if i:
                    sums[self.parents[i]] += density[i]
        menus = [tags >= MENU_LINKS and 2 * link > all_ for tags, link, all_ in zip(link_tags, link_chars, chars)]
        return density, sums, menus

    def main_nodes(self) -> tuple[set[int], set[int]]:
        """The roots of the subtrees that make up the article, and of those within that do not belong to it."""
        density, sums, menus = self.densities()
        core = max(range(len(sums)), key=sums.__getitem__)
        path = [core]
        while path[-1]:
            path.append(self.parents[path[-1]])
        for node in path:
            if self.names[node] in ("article", "main"):
                return {node}, {i for i, menu in enumerate(menus) if menu and i != node and self.names[i] not in INLINE and i not in path}
        threshold = min(density[n] for n in path)
        on_path = set(path)
        # A heading belongs to the text that it stands above.
        return {core} | {
            i
            for i in range(1, len(sums))
            if self.parents[i] in on_path and i not in on_path and self.parents[i] != core
            and (density[i] >= threshold > 0 or self.names[i] in HEADINGS)
        }, set()


def main_text(source: str | None) -> str:
    """The article of an HTML page as plain text, one line per block; empty if there is none.

    References are decoded and white space within a block becomes one space.
    Unclosed, misnested and cut-off markup is read as far as it goes.
    """
    if not source:
        return ""
    page = Page(source)
    chosen, left_out = page.main_nodes()
    inside = [False] * len(page.names)
    for i, parent in enumerate(page.parents):
        inside[i] = i in chosen or (parent >= 0 and inside[parent] and i not in left_out)
    # Text straight in the body counts when the body itself is the core.
    lines: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if inside[node]:
            lines.setdefault(block, []).append(text)
    joined = (" ".join("".join(parts).split()) for parts in lines.values())
    return "\n".join(line for line in joined if line)


def extract_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` without the ``source`` column, with ``text`` and its length ``n_chars``.

    Null and empty pages give an empty text.  Columns named text or n_chars are replaced.
    """
    base = pages.drop("text", "n_chars") if source not in ("text", "n_chars") else pages
    kept = [c for c in base.columns if c != source]
    schema = base.select(*kept).withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(s.as_py()) for s in batch.column(0)]
            lengths = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string()), lengths], schema.names)

    return base.select(source, *kept).mapInArrow(run, schema)
