"""Extract the article from web pages by the density of text in their element trees.

Articles have much text for each tag and little of it in links; menus and
footers are the opposite. Each element's density is its number of characters
outside links for each tag inside it. The element whose children's densities
add up to most holds the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Elements that begin a new block of text; all others stand within a line.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre section "
    "summary table tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can hold a whole article.
HOLDERS = frozenset("article body center div html main section td".split())
# Elements that never belong to an article's text.
NOISE = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
# Classes and ids of menus, notices, adverts and the like, alone or as the first or last part of a name.
NOISE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_NAMES = frozenset("comment commentlist comments discussion disqus replies respond".split())
# An open element of the first kind ends when one of the second begins, unless one of the third lies between.
ENDED_BY = {
    "li": ("li", "ul ol menu dir"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr tbody tfoot", "table"),
    "td": ("td th tr tbody tfoot", "table"), "th": ("td th tr tbody tfoot", "table"), "option": ("option optgroup", "select"),
}
UNFINISHED_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")
MENU_LINKS = 3  # links in a list without other text that make it a menu

KEPT, HEADER, DROPPED = 0, 1, 2


def _names(value: str | None) -> set[str]:
    """The names in a class or id, and the first and last part of each; "no-ads" and "has-sidebar" name no part."""
    found = set()
    for name in (value or "").lower().split():
        parts = re.split(r"[-_]+", name)
        found |= {name} if parts[0] in ("has", "no", "with", "without") else {name, parts[0], parts[-1]}
    return found


class Page(HTMLParser):
    """A page's elements in page order, with their parents, and its pieces of text.

    Missing end tags are supplied: a block ends an open paragraph, a list item the one before it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.drop = ["html"], [-1], [set()], [KEPT]
        self.pieces: list[tuple[int, str, bool]] = []  # element, text, whether it is in a link
        self.stack = [0]
        self.open: dict[str, int] = {}
        self.feed(UNFINISHED_TAG.sub("", html))
        self.close()

    def _end(self, at: int) -> None:
        """End the elements of the stack from ``at`` on."""
        for element in self.stack[at:]:
            self.open[self.tags[element]] -= 1
        del self.stack[at:]

    def _end_open(self, tags, within=()) -> None:
        """End the innermost open element of ``tags`` if no element of ``within`` lies inside it."""
        if any(self.open.get(tag) for tag in tags):
            for at in range(len(self.stack) - 1, 0, -1):
                tag = self.tags[self.stack[at]]
                if tag in tags:
                    return self._end(at)
                if tag in within:
                    return None
        return None

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            if tag != "br":
                self._end_open(("p",), ("td", "th", "button", "object"))
            for ended, (starts, within) in ENDED_BY.items():
                if tag in starts.split():
                    self._end_open((ended,), within.split())
            self.pieces.append((self.stack[-1], " ", False))
        given = dict(attrs)
        names = _names(given.get("class")) | _names(given.get("id"))
        hidden = "hidden" in given or "display:none" in (given.get("style") or "").replace(" ", "").lower()
        noisy = tag in NOISE or hidden or (given.get("role") or "").lower() in ROLES
        self.tags.append(tag)
        self.parents.append(self.stack[-1])
        self.names.append(names)
        self.drop.append(DROPPED if noisy else HEADER if tag == "header" else KEPT)
        if tag not in VOID:
            self.stack.append(len(self.tags) - 1)
            self.open[tag] = self.open.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in VOID or tag in ("html", "body"):
            return
        self._end_open((tag,), () if tag in BLOCKS else BLOCKS)
        if tag in BLOCKS:
            self.pieces.append((self.stack[-1], " ", False))

    def handle_data(self, data):
        self.pieces.append((self.stack[-1], data, bool(self.open.get("a"))))

    def mark_noise(self) -> None:
        """Settle for each element whether it is dropped, by its own marks and those around it."""
        holds = [False] * len(self.tags)  # an article, or the page's main heading for forms around all of it
        headed = [False] * len(self.tags)
        articles = [False] * len(self.tags)
        for element in range(len(self.tags) - 1, 0, -1):
            tag, parent = self.tags[element], self.parents[element]
            holds[parent] |= holds[element] or (tag in ("article", "main") and not self.names[element] & COMMENT_NAMES)
            headed[parent] |= headed[element] or tag == "h1"
        for element in range(1, len(self.tags)):
            tag, parent, own = self.tags[element], self.parents[element], self.drop[element]
            names = self.names[element]
            articles[element] = articles[parent] or tag in ("article", "main")
            if own == HEADER and not articles[parent]:
                own = DROPPED
            if tag == "form" and (holds[element] or headed[element]):
                own = KEPT
            elif tag not in ("html", "body", "main") and not holds[element]:
                if names & COMMENT_NAMES or (tag != "article" and names & NOISE_NAMES and tag not in HEADINGS):
                    own = DROPPED
            around = self.drop[parent]
            if around == HEADER and tag in HEADINGS:
                around = KEPT
            self.drop[element] = max(own, around)

    def main_text(self) -> str:
        """The text of the element that holds the article, its white space as single spaces."""
        self.mark_noise()
        size = len(self.tags)
        last = list(range(size))  # the last element inside each
        chars, links, inside, link_tags = ([0] * size for _ in range(4))
        sums, density = [0.0] * size, [0.0] * size
        for element, text, linked in self.pieces:
            if not self.drop[element]:
                length = len(text) - text.count(" ")
                chars[element] += length
                if linked:
                    links[element] += length
                else:
                    sums[element] += length
        for element in range(size - 1, -1, -1):
            parent = self.parents[element]
            density[element] = (chars[element] - links[element]) / max(1, inside[element])
            if parent < 0:
                continue
            last[parent] = max(last[parent], last[element])
            if not self.drop[element]:
                chars[parent] += chars[element]
                links[parent] += links[element]
                inside[parent] += inside[element] + 1
                link_tags[parent] += link_tags[element] + (self.tags[element] == "a")
                sums[parent] += density[element]
        best = 0
        for element in range(1, size):
            if self.tags[element] in HOLDERS and not self.drop[element]:
                within = element <= last[best]
                if sums[element] > sums[best] or (within and sums[element] == sums[best]):
                    best = element
        best = self._whole_article(best, density, chars)
        for element in range(best + 1, last[best] + 1):
            listed = self.tags[element] in ("ul", "ol") and link_tags[element] >= MENU_LINKS
            if self.drop[self.parents[element]] == DROPPED or (listed and chars[element] == links[element]):
                self.drop[element] = DROPPED  # a menu
        kept = (text for element, text, _ in self.pieces if text == " " or self._shown(element, best, last[best]))
        return " ".join("".join(kept).split())

    def _shown(self, element: int, first: int, last: int) -> bool:
        return first <= element <= last and not self.drop[element]

    def _whole_article(self, best: int, density: list[float], chars: list[int]) -> int:
        """The element around ``best`` that holds the whole article, if ``best`` is a section of it.

        An article element is taken whole. Elsewhere sections are alike: the
        search moves towards the body while an element has a sibling of the same
        kind that is at least half as dense as the sparsest element on the way.
        """
        path = [best]
        while self.parents[path[-1]] >= 0:
            path.append(self.parents[path[-1]])
        for element in path:
            if self.tags[element] == "article":
                return element
        least = min(density[element] for element in path) / 2
        for element, parent in zip(path[:-1], path[1:], strict=True):
            kind = self.tags[element], self.names[element]
            if kind[0] in ("main", "body", "html"):
                return element
            alike = (
                other
                for other in range(parent + 1, len(self.tags))
                if self.parents[other] == parent and other != element and not self.drop[other]
            )
            if not any((self.tags[o], self.names[o]) == kind and chars[o] and density[o] >= least for o in alike):
                return element
        return path[-1]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(html).main_text() if html else "" for html in batch.column("html").to_pylist()]
        lengths = pa.array([len(text) for text in texts], pa.int64())
        arrays = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), lengths]
        yield pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html), and its number of characters.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out; an article's own headings stay. Character
    references are decoded. White space is one space, also between blocks. A
    null or empty page, and one without text outside these parts, gives an
    empty text. Repeated rows are extracted each.
    """
    chosen = pages.select("page_id", "url", "html")
    return chosen.mapInArrow(_extract, f"page_id {chosen.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main texts of a source folder's pages."""
    return extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
