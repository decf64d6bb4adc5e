"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

A streaming parser splits each page into lines, one per text block. Each line's text-to-tag ratio is smoothed over
its neighbours, and a threshold splits the lines into a dense and a sparse cluster. The element with the most dense
text is the content region. It is extracted in full to preserve headings and short paragraphs.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earmark.llm.batches import map_texts

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_LAYOUT_TAGS = frozenset(
    "address article body caption center details div fieldset html main section summary".split()
)
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS | _PROSE_TAGS | _LAYOUT_TAGS | _TABLE_TAGS | {"br", "hr"}
)
_CLOSED_BY_SIBLING = frozenset("a dd dt li td th tr".split())
# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    widget""".split()
)
# Words that identify a header as part of the article.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Class name modifiers, such as "has-sidebar", that describe an element's features or category rather than its role.
_MODIFIER = re.compile(r"(?<![A-Za-z])(?:category|has|no|tag|with|without)[-_]\S*")
_COMMENTS_HEADING = re.compile(
    r"(?:reader )?comments(?: \(\d+\))?|\d+ (?:comments?|responses?|repl(?:y|ies))|leave a (?:comment|reply)",
    re.I,
)
_MAX_LINK_DENSITY = 0.6
# Score multiplier for a region that contains the headline or is an article with no similar siblings.
_ARTICLE_BONUS = 3


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element with state inherited from its ancestors. Spans lines ``start`` to ``end`` (exclusive)."""

    tag: str
    classes: str = ""
    parent: "_Element | None" = None
    article: "_Element | None" = None
    block: "_Element | None" = None
    is_unseen: bool = False
    is_link: bool = False
    is_prose: bool = False
    is_furniture: bool = False
    start: int = 0
    end: int = 0


@dataclass(slots=True)
class _Line:
    text: str
    link_share: float
    tags: int
    element: _Element
    is_headline: bool
    is_menu: bool


class _LineParser(HTMLParser):
    """Parse HTML into text lines. Unclosed elements end with their parents, and unmatched end tags are ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements, self.lines = [_Element("")], []
        self._current = self.elements[0]
        self._open = Counter()
        self._current.block = self._current
        self._pieces = []
        self._linked = 0
        self._links_home = False
        self._tags = 0

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        is_boilerplate = self._is_furniture(tag, attributes)
        if (tag in _BLOCK_TAGS or is_boilerplate) and not self._current.is_unseen:
            self._end_line()
            if tag != "br":
                self._close("p")
        if tag == self._current.tag and tag in _CLOSED_BY_SIBLING:
            self._close(tag)
        self._tags += 1
        self._links_home |= tag == "a" and attributes.get("href") == "/"
        if tag in _VOID_TAGS:
            return
        parent = self._current
        is_hidden = (
            "hidden" in attributes
            or re.search(r"display: *none", attributes.get("style") or "") is not None
        )
        element = _Element(
            tag,
            attributes.get("class") or "",
            parent,
            parent.article,
            start=len(self.lines),
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.is_unseen = parent.is_unseen or is_hidden or tag in _NON_CONTENT_TAGS
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        element.is_prose = tag in _PROSE_TAGS or (
            parent.is_prose and tag not in _LAYOUT_TAGS
        )
        element.is_furniture = is_boilerplate
        if not parent.article and (
            tag == "article" or attributes.get("itemprop") == "articleBody"
        ):
            element.article = element
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def handle_endtag(self, tag):
        self._tags += 1
        self._close(tag)

    def handle_data(self, data):
        if not self._current.is_unseen:
            self._pieces.append(data)
            if self._current.is_link:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=True):
        """Parse ``<![...`` as a comment, as browsers do. The base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_line()
        while self._current:
            self._current.end, self._current = len(self.lines), self._current.parent

    def _is_furniture(self, tag: str, attributes: dict[str, str | None]) -> bool:
        """Return whether a new element's tag or attributes mark it as boilerplate."""
        if tag in ("html", "body", "main") or (
            tag not in _BLOCK_TAGS and self._open["p"]
        ):
            return False
        label = _MODIFIER.sub(
            "",
            " ".join(
                filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
            ),
        )
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)}
        hints = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
        if self._current.article or self._open["main"] or words & _ARTICLE_WORDS:
            hints.discard("header")
        return bool(hints)

    def _close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            element = self._current
            if (
                element.tag in _BLOCK_TAGS or element.is_furniture
            ) and not element.is_unseen:
                self._end_line()
            element.end, self._current = len(self.lines), element.parent
            self._open[element.tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(self._linked / len(text), 1)
            # A heading that links to the home page is the site name, not a headline.
            is_headline = self._open["h1"] > 0 and not self._links_home
            is_menu = link_density > _MAX_LINK_DENSITY and not (
                is_headline or self._open["p"]
            )
            self.lines.append(
                _Line(
                    text, link_density, self._tags, self._current, is_headline, is_menu
                )
            )
            self._tags = 0
        self._pieces, self._linked, self._links_home = [], 0, False


def extract_main_text(pages: DataFrame, *, sigma: float = 1.0) -> DataFrame:
    """Add a ``text`` column to ``pages`` (html, ...) with the article text, one block per line, without boilerplate.

    Character references are decoded, and whitespace within a block is collapsed to one space. ``sigma`` is the
    smoothing width, in lines. Each page is parsed independently and in full, however long or malformed, so duplicate
    rows get the same result and empty input produces empty output. Null pages and pages without content yield an
    empty string. Ties between regions go to the first one. An existing ``text`` column is overwritten.
    """
    if sigma <= 0:
        raise ValueError(f"sigma must be positive, not {sigma}")
    text = map_texts(
        lambda html: main_text(html.decode("utf-8-sig", "replace"), sigma),
        pa.string(),
        "html",
    )
    return pages.withColumn("text", text)


def main_text(html: str, sigma: float = 1.0) -> str:
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    lines = parser.lines
    is_candidate = _content_candidate_mask(lines, parser.elements)
    if not is_candidate.any():
        return ""
    ratios = np.array(
        [len(line.text) * (1 - line.link_share) / max(line.tags, 1) for line in lines]
    )
    # Use a log scale so that one very long paragraph does not push typical ones into the sparse cluster.
    density = smooth(np.log1p(ratios * is_candidate), sigma)
    is_dense = is_candidate & (
        density >= min(upper_cluster_start(density), density[is_candidate].max())
    )
    return "\n".join(
        lines[i].text
        for i in _content_lines(lines, parser.elements, is_dense)
        if is_candidate[i]
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    radius = int(3 * sigma + 1)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def upper_cluster_start(values: np.ndarray) -> float:
    """Return the smallest value of the upper cluster in the two-cluster split that minimizes squared error."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    explained_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return sorted_values[explained_variance.argmax() + 1]


def _content_candidate_mask(lines: list[_Line], elements: list[_Element]) -> np.ndarray:
    """Return a line mask excluding menus, boilerplate, comments and, if an article has a headline, lines outside it."""
    char_offsets = np.cumsum([0, *(len(line.text) for line in lines)])
    headline_counts = np.cumsum([0, *(line.is_headline for line in lines)])
    for element in elements[1:]:
        is_nested_article = (
            element.tag == "article" and element.parent.article is not None
        )
        if is_nested_article or (
            element.is_furniture
            and element.tag in ("article", "div", "form", "section")
        ):
            has_most_text = (
                2 * (char_offsets[element.end] - char_offsets[element.start])
                > char_offsets[-1]
            )
            content_signals = (
                has_most_text,
                headline_counts[element.end] > headline_counts[element.start],
            )
            # With both signals, a form or an element with a class like "sidebar-left" is a page wrapper. With
            # neither, a nested article is a comment or a teaser.
            element.is_furniture = not (
                all(content_signals) if element.is_furniture else any(content_signals)
            )
        element.is_furniture |= element.parent.is_furniture
    is_candidate = np.array(
        [not (line.is_menu or line.element.is_furniture) for line in lines], bool
    )
    for i, line in enumerate(lines):
        if line.element.tag in ("h2", "h3", "h4") and _COMMENTS_HEADING.fullmatch(
            line.text
        ):
            is_candidate[i : line.element.parent.end] = False
    main_articles = {
        lines[i].element.article
        for i in np.flatnonzero(is_candidate * np.diff(headline_counts))
    } - {None}
    return (
        is_candidate & [line.element.article in main_articles for line in lines]
        if main_articles
        else is_candidate
    )


def _content_lines(
    lines: list[_Line], elements: list[_Element], is_dense: np.ndarray
) -> list[int]:
    """Return the line indices of the region with the most dense text, its continuations and the preceding headline."""
    regions = _find_regions(elements)
    signature_counts = Counter(map(_element_signature, elements))
    weights = Counter()
    for line in (lines[i] for i in np.flatnonzero(is_dense)):
        # Text in many containers with the same signature is more likely a comment list than article paragraphs.
        n_containers = (
            1
            if line.element.is_prose
            else signature_counts[_element_signature(line.element.block)]
        )
        weights[regions[line.element]] += (
            0 if line.is_headline else len(line.text) / n_containers**0.5
        )
    headline_indices = [
        i
        for i, line in enumerate(lines)
        if line.is_headline and not line.element.is_furniture
    ]
    headline_regions = {regions[lines[i].element] for i in headline_indices}

    def score_region(region: _Element) -> float:
        has_bonus = region in headline_regions or (
            region.article and signature_counts[_element_signature(region)] == 1
        )
        return weights[region] * (_ARTICLE_BONUS if has_bonus else 1)

    best = max(weights, key=score_region)
    parent = best.parent
    if (
        not best.article
        and best not in headline_regions
        and parent in headline_regions
        and parent.tag != "body"
    ):
        # If the element with the headline has direct child paragraphs, the densest region is only part of the content.
        if any(element.tag == "p" and element.parent is parent for element in elements):
            weights[parent] += weights[best]
            best = parent

    def is_continuation(region: _Element) -> bool:
        same_signature = _element_signature(region) == _element_signature(best)
        return same_signature and bool(
            best.classes
            or best.tag == "section"
            or 2 * weights[region] >= weights[best]
        )

    indices = [
        i
        for region in filter(is_continuation, elements)
        for i in range(region.start, region.end)
    ]
    if best.article:
        return indices
    body = _body_boundary_candidates(lines, indices, is_dense, best)
    lead_start = max((i for i in headline_indices if i <= body[-1]), default=body[0])
    lead = (
        range(lead_start, body[0])
        if not any(line.is_menu for line in lines[lead_start : body[0]])
        else ()
    )
    return [*lead, *(i for i in indices if body[0] <= i <= body[-1])]


def _body_boundary_candidates(
    lines: list[_Line], indices: list[int], is_dense: np.ndarray, region: _Element
) -> list[int]:
    """Return the ``indices`` that may start or end the article: prose, and containers similar to a dense one."""
    container_lines = [
        lines[i] for i in indices if is_dense[i] and not lines[i].element.is_prose
    ]
    prose_chars = sum(
        len(lines[i].text) for i in indices if is_dense[i] and lines[i].element.is_prose
    )
    if region.tag in ("", "body") and prose_chars > sum(
        len(line.text) for line in container_lines
    ):
        # The article has no wrapper element, so containers before and after its paragraphs are page boilerplate.
        container_lines = []
    signatures = {_element_signature(line.element.block) for line in container_lines}
    return [
        i
        for i in indices
        if lines[i].element.is_prose
        or _element_signature(lines[i].element.block) in signatures
    ]


def _element_signature(element: _Element) -> tuple:
    """Return a key shared by sibling elements with the same tag and classes."""
    return element.parent, element.tag, element.classes


def _find_regions(elements: list[_Element]) -> dict[_Element, _Element]:
    """Map each element to its enclosing article, or else the nearest multi-line layout element or table cell."""
    regions = {elements[0]: elements[0]}
    for element in elements[1:]:
        is_region = element.end - element.start > 1 and (
            element.tag in _LAYOUT_TAGS or element.tag == "td"
        )
        regions[element] = element.article or (
            element if is_region else regions[element.parent]
        )
    return regions
