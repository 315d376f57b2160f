"""The main text of web pages, found by a graphical model over each page's element tree.

Every element and every block of text is a node that is content or not. A node's own evidence is
its tag, its parent's tag, the words in its class, id and role, and for text its length and whether
it is a link; a potential ties each node to its parent, since what lies in an article is mostly
part of it. All potentials are counts from the labelled pages kept beside this module. Messages
passed up and then down the tree give each block its exact marginal, and blocks more likely
content than not make up the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements whose text is never shown as text of the page.
UNSEEN = frozenset("head title script style noscript template textarea select option button svg iframe object".split())
#: Any other start tag ends an open head.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: A start tag ends an open element of these kinds, up to the element that may hold both.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Names with one of these parts say what an element is not, as in ``comment-free``.
DENIALS = frozenset("free no non not without".split())
TEXT = "text"


def name_words(names: str) -> set[str]:
    """The words in class names, ids and roles; names that deny something stay whole."""
    words: set[str] = set()
    for name in names.lower().split():
        parts = re.findall("[a-z]+", name)
        words.update([name] if DENIALS.intersection(parts) else parts)
    return words


class PageTree(HTMLParser):
    """Reads a page, however broken, into nodes listed parents first."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents: list[int] = [-1]
        self.tags: list[str] = ["page"]
        self.evidence: list[list[str]] = [[]]
        self.texts: list[str] = [""]
        self.marks: list[bool | None] = [None]
        self._open: list[int] = [0]
        self._open_tags: Counter[str] = Counter()
        self._unseen = 0
        self._parts: list[str] = []
        self._linked = 0

    def _add(self, tag: str, evidence: list[str], text: str = "", mark: bool | None = None) -> int:
        self.parents.append(self._open[-1])
        self.tags.append(tag)
        self.evidence.append(evidence)
        self.texts.append(text)
        self.marks.append(mark)
        return len(self.tags) - 1

    def _end_block(self) -> None:
        raw = "".join(self._parts)
        text = " ".join(raw.split())
        if text:
            size = "long" if len(text) >= 80 else "short"
            link = "link" if 2 * self._linked > len(raw) else "plain"
            self._add(TEXT, [f"{size} {link}"], text)
        self._parts, self._linked = [], 0

    def _close(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        closed = [self.tags[node] for node in self._open[depth:]]
        self._unseen -= sum(tag in UNSEEN for tag in closed)
        self._open_tags.subtract(closed)
        del self._open[depth:]

    def _close_before(self, closed: set[str], limits: set[str]) -> None:
        # Mostly none is open, and nested elements needn't be gone through.
        if not any(self._open_tags[tag] for tag in closed):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in closed:
                self._end_block()
                self._close(depth)
                return
            if tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._close_before({"head"}, {"template"} if tag == "body" else UNSEEN - {"head"})
        if tag == "br":
            self._parts.append(" ")
            return
        if tag in ENDS:
            self._close_before(*ENDS[tag])
        if tag in INLINE:
            if tag == "a":
                self._close_before({"a"}, {"td", "th", "li", "p", "div"})
        else:
            self._close_before({"p"}, {"table", "button"})
            self._end_block()
        if tag in VOID:
            return
        given = dict(attrs)
        parent = self.tags[self._open[-1]]
        if tag in INLINE:
            evidence = []
        else:
            names = name_words(" ".join(given.get(name) or "" for name in ("class", "id", "role")))
            evidence = [f"<{tag}>", f"<{parent}><{tag}>", *sorted(names)]
        self._open.append(self._add(tag, evidence, mark=True if "main" in given else False if "off" in given else None))
        self._open_tags[tag] += 1
        self._unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if not self._open_tags[tag]:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[depth]] == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        if self.tags[self._open[-1]] == "head" and data.strip():
            self._close(len(self._open) - 1)
        if not self._unseen:
            self._parts.append(data)
            if any(self.tags[node] == "a" for node in self._open[-3:]):
                self._linked += len(data)

    def read(self, html: str) -> PageTree:
        self.feed(html)
        self.close()
        self._end_block()
        return self


class ContentModel:
    """Potentials of the tree model, each a log ratio or log probability."""

    def __init__(self, pages: list[str], smoothing: float = 0.3):
        seen, kinds = (Counter(), Counter()), Counter()
        ties: Counter[tuple[bool, bool]] = Counter()
        for page in pages:
            tree = PageTree().read(page)
            labels: list[bool] = []
            for node, parent in enumerate(tree.parents):
                mark = tree.marks[node]
                labels.append(mark if mark is not None else parent >= 0 and labels[parent])
                kinds[labels[node]] += 1
                seen[labels[node]].update(tree.evidence[node])
                if parent >= 0:
                    ties[labels[parent], labels[node]] += 1
        self.evidence = {
            name: math.log((seen[1][name] + smoothing) / (kinds[True] + 1)) - math.log((seen[0][name] + smoothing) / (kinds[False] + 1))
            for name in seen[0] | seen[1]
        }
        self.ties = [[(ties[a, b] + smoothing) / (ties[a, False] + ties[a, True] + 2 * smoothing) for b in (False, True)] for a in (False, True)]

    def marginals(self, tree: PageTree) -> list[float]:
        """Probability that each node is content."""
        (off_off, off_on), (on_off, on_on) = self.ties
        known, n = self.evidence, len(tree.parents)
        off, on = [1.0] * n, [math.exp(min(60.0, sum(known.get(name, 0.0) for name in names))) for names in tree.evidence]
        on[0] = 0.0
        up = [(1.0, 1.0)] * n
        for node in range(n - 1, 0, -1):
            total = off[node] + on[node]
            a, b = off[node] / total, on[node] / total
            up[node] = message = (off_off * a + off_on * b, on_off * a + on_on * b)
            parent = tree.parents[node]
            off[parent] *= message[0]
            on[parent] *= message[1]
            if off[parent] + on[parent] < 1e-200:
                off[parent], on[parent] = off[parent] * 1e200, on[parent] * 1e200
        marginal = [0.0] * n
        for node in range(1, n):
            parent, (a, b) = tree.parents[node], up[node]
            # What the parent knows without this node.
            above_off, above_on = (1 - marginal[parent]) / a, marginal[parent] / b
            from_off, from_on = above_off * off_off + above_on * on_off, above_off * off_on + above_on * on_on
            x, y = off[node] * from_off, on[node] * from_on
            marginal[node] = y / (x + y)
        return marginal

    def main_text(self, html: str) -> str:
        """The content blocks in page order, parted by an empty line."""
        tree = PageTree().read(html)
        marginal = self.marginals(tree)
        return "\n\n".join(text for text, p in zip(tree.texts, marginal, strict=True) if text and p > 0.5)


@lru_cache(maxsize=1)
def trained_model() -> ContentModel:
    """The model of the labelled pages, one page a line; fitted once in each process."""
    pages = resources.files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    return ContentModel(pages.splitlines())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` of every row.

    Reads only ``page_id``, ``url`` and ``html``. A missing page, or one without an article, gives
    an empty text; repeated rows each give theirs, and an empty table gives an empty result.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = trained_model()
        for batch in batches:
            texts = [model.main_text(page.as_py() or "") for page in batch.column("html")]
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
