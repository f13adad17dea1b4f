"""Main content extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line is scored by the ratio of its plain text to its tags. Link text counts as markup, as does
unambiguous boilerplate such as a ``nav`` or an ad. A low-trust class, id or role only lowers the ratio.
The ratios are smoothed with a Gaussian kernel, so that a short line among long ones is not dropped,
and then split into two clusters. Runs of lines in the upper cluster are the content regions.

The article is the element that contains most of these regions' text. All of its plain paragraphs are kept,
which recovers the boundaries blurred by smoothing. A nested container that is markup-heavy or low-trust is
kept only if it lies in a content region. Links are classified by their container, so a linked heading or
source is kept, while a menu, a call to action or a comment with an author link is dropped. Length alone
is never the deciding factor.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishladder.llm.batches import make_text_udf
from fishladder.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    parse_lines,
)

# Standard deviation of the Gaussian kernel, in lines.
SIGMA = 1.0
# Score multiplier, applied once for text inside the page's <article> and again for text right after the headline.
MARKUP_BONUS = 3.0
# Lines with a smaller fraction of non-link text look like a menu.
MIN_PLAIN_SHARE = 0.25
# A single line outside a paragraph is a call to action if its link density exceeds this.
MAX_LINK_SHARE = 0.25


def extract_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Replace the ``html`` column with the article ``text`` and its length, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines; ``<br>`` ends a block. A null, empty or all-boilerplate page yields an empty
    string. Ties between article candidates go to the first. Pages may have any length, all rows and
    other columns are preserved, and empty input yields an empty result.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, sigma) for html in batch.to_pylist()], pa.string()
        )

    texts = pages.withColumn(
        "text", make_text_udf(extract_batch, "string")("html")
    ).drop("html")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, sigma: float = SIGMA) -> str:
    """Extract the article text from a single page."""
    lines, elements = parse_lines(html)
    _propagate_boilerplate(lines, elements)
    ratios = np.array([_content_weight(line) / max(line.n_tags, 1) for line in lines])
    if not ratios.any():
        return ""
    smoothed = smooth(np.log1p(ratios), sigma)
    # Smoothing must not raise the density of a low-trust line.
    densities = np.where(
        [line.element.trust < 1 for line in lines],
        np.minimum(np.log1p(ratios), smoothed),
        smoothed,
    )
    dense_mask = (ratios > 0) & (
        densities >= min(cluster_threshold(smoothed), densities[ratios > 0].max())
    )
    article_indices = np.flatnonzero(
        _article_line_mask(lines, elements, dense_mask * densities)
    )
    article_lines = [
        lines[idx] for idx in article_indices if not lines[idx].element.is_furniture
    ]
    return "\n".join(line.text for line in _drop_menus(article_lines, lines))


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel, zero-padding both ends."""
    radius = int(3 * sigma) + 1
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the two-way split that minimizes within-cluster variance.

    A zero is appended so that a page with only content can fall entirely in the upper cluster.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    n_lower = np.arange(1, len(sorted_values))
    cum_deviation = n_lower * sorted_values.mean() - np.cumsum(sorted_values)[:-1]
    return sorted_values[1 + np.argmax(cum_deviation**2 / (n_lower * n_lower[::-1]))]


def _is_prose(line: Line) -> bool:
    mostly_links = line.n_plain_chars < MIN_PLAIN_SHARE * len(line.text)
    return not line.element.is_furniture and (
        not mostly_links or line.element.tag == "h1"
    )


def _content_weight(line: Line) -> float:
    return _is_prose(line) * line.n_plain_chars * line.element.trust


def _find_landmark(elements: Sequence[Element], tag: str) -> Element | None:
    return next(
        (
            elem
            for elem in elements
            if elem.tag == tag and elem.stop > elem.first and not elem.is_furniture
        ),
        None,
    )


def _propagate_boilerplate(lines: Sequence[Line], elements: Sequence[Element]) -> None:
    """Propagate the boilerplate flag to descendants, unless it is on a layout wrapper such as ``sidebar-left``.

    A wrapper contains the headline or ``<main>``, plus either most of the text or several paragraphs.
    """
    cum_chars = np.cumsum([0, *(line.n_plain_chars for line in lines)]).tolist()
    cum_paragraphs = np.cumsum(
        [0, *(line.element.tag == "p" for line in lines)]
    ).tolist()
    landmark_starts = [
        landmark.first
        for tag in ("main", "h1")
        if (landmark := _find_landmark(elements, tag))
    ]
    for element in elements[1:]:
        if element.is_furniture:
            n_chars = cum_chars[element.stop] - cum_chars[element.first]
            has_most_text = n_chars > cum_chars[-1] / 2
            if any(element.first <= start < element.stop for start in landmark_starts):
                has_paragraphs = (
                    cum_paragraphs[element.stop] - cum_paragraphs[element.first] > 1
                )
                element.is_furniture = not has_most_text and (
                    not has_paragraphs or element.tag == "header"
                )
            elif element.tag == "form" and element.parent.tag == "body":
                element.is_furniture = not (
                    has_most_text and element.stop - element.first > 3
                )
        element.is_furniture |= element.parent.is_furniture


def _nearest_containers(elements: Sequence[Element]) -> dict[Element, Element]:
    """Map each element to its nearest multi-line container, ``<article>`` or ``<main>``, which may be itself."""
    containers = {elements[0]: elements[0]}
    for element in elements[1:]:
        is_container = element.tag in CONTAINER_TAGS and (
            element.stop - element.first > 1 or element.tag in ("article", "main")
        )
        containers[element] = element if is_container else containers[element.parent]
    return containers


def _article_line_mask(
    lines: Sequence[Line], elements: Sequence[Element], densities: np.ndarray
) -> np.ndarray:
    """Return a mask of the article's lines. Containers are scored by content text, weighted by smoothed ``densities``."""
    containers = _nearest_containers(elements)
    headline = _find_landmark(elements, "h1")
    dense_mask = densities > 0
    line_containers = [containers[line.element] for line in lines]
    scores: Counter[Element] = Counter()
    for idx in np.flatnonzero(dense_mask):
        scores[line_containers[idx]] += _content_weight(lines[idx]) * densities[idx]
    lead_indices = (
        np.flatnonzero(dense_mask[headline.stop :])[:1] + headline.stop
        if headline
        else ()
    )
    article = _find_landmark(elements, "article")
    lead_containers = [line_containers[idx] for idx in lead_indices]
    best = max(
        scores,
        key=lambda elem: scores[elem]
        * MARKUP_BONUS ** (_covers(article, elem) + (elem in lead_containers)),
    )

    # The article may be split across containers, with its headline and lead paragraph preceding them.
    enclosing = containers[best.parent or best]
    has_headline = (
        headline is not None
        and _covers(enclosing, headline)
        and headline.stop <= best.first
    )
    has_headline = has_headline and (
        enclosing.tag != "body" or headline.stop == best.first
    )
    parts = [
        elem
        for elem in scores
        if elem is best
        or _is_article_continuation(
            elem, best, lines, headline if has_headline else None
        )
    ]

    article_mask = np.zeros(len(lines), bool)
    for container in (
        *parts,
        *[elem for elem in elements if elem.tag == "article" and _covers(elem, best)][
            -1:
        ],
    ):
        article_mask[container.first : container.stop] = True
    for inset in _find_insets(lines, elements, parts, dense_mask):
        article_mask[inset.first : inset.stop] = False
    for idx in range(headline.first, parts[-1].first) if has_headline else ():
        element = lines[idx].element
        article_mask[idx] |= element.tag in HEADING_TAGS or (
            dense_mask[idx] and element.tag == "p" and element.parent is enclosing
        )
    if headline and _covers(best, headline):
        article_mask[headline.first : headline.stop] = True
    return article_mask


def _covers(outer: Element | None, inner: Element) -> bool:
    return outer is not None and outer.first <= inner.first and inner.stop <= outer.stop


def _is_article_continuation(
    candidate: Element, best: Element, lines: Sequence[Line], headline: Element | None
) -> bool:
    """Return whether ``candidate`` is a sibling of ``best`` with matching markup, or with prose under the same headline."""
    if (candidate.parent, candidate.tag) != (best.parent, best.tag):
        return False
    if candidate.classes == best.classes and (
        candidate.classes or candidate.tag == "section"
    ):
        return True
    inner_lines = _non_boilerplate_lines(candidate, lines)
    is_plain = (
        all(map(_is_prose, inner_lines))
        and sum(line.element.parent is candidate for line in inner_lines) > 1
    )
    return (
        headline is not None
        and headline.stop <= candidate.first
        and candidate.parent.tag != "body"
        and is_plain
    )


def _find_insets(
    lines: Sequence[Line],
    elements: Sequence[Element],
    parts: Sequence[Element],
    dense_mask: np.ndarray,
) -> Iterator[Element]:
    """Yield containers in or beside the article that have low text density or are structured like ads or comments."""
    part_set = set(parts)
    paragraph_indices = [
        idx
        for idx, line in enumerate(lines)
        if line.element.tag == "p" and line.element.parent in part_set
    ]
    if not paragraph_indices:
        return
    comment_mask = _comment_line_mask(lines, elements, paragraph_indices[-1])
    for element in elements[1:]:
        if (
            element.tag in CONTAINER_TAGS
            and element not in part_set
            and (element.parent in part_set or element.parent is parts[0].parent)
        ):
            inner_lines = _non_boilerplate_lines(element, lines)
            lengths = [
                len(line.text) * (not line.element.is_furniture)
                for line in lines[element.first : element.stop]
            ]
            is_comment, is_dense = (
                2 * (lengths @ mask[element.first : element.stop]) > sum(lengths)
                for mask in (comment_mask, dense_mask)
            )
            is_sparse = not is_dense and (
                element.trust < element.parent.trust or _is_markup_heavy(inner_lines)
            )
            if (
                element.parent.tag == "body"
                or is_sparse
                or is_comment
                or _is_menu(inner_lines)
                or _is_call_to_action(inner_lines)
            ):
                yield element


def _comment_line_mask(
    lines: Sequence[Line], elements: Sequence[Element], last_paragraph_idx: int
) -> np.ndarray:
    """Return a mask of the lines in user comments.

    A comment is a container that starts with an author link and either has similar siblings or follows the article.
    """
    containers = (
        elem
        for elem in elements
        if (elem.tag in CONTAINER_TAGS or elem.tag == "li")
        and elem.stop - elem.first > 1
    )
    candidates = [
        elem
        for elem in containers
        if not _is_text(lines[elem.first])
        and not lines[elem.first].element.is_furniture
    ]
    sibling_counts = Counter((elem.parent, elem.tag) for elem in candidates)
    comment_mask = np.zeros(len(lines), bool)
    for element in candidates:
        follows_article = element.tag != "li" and element.first > last_paragraph_idx
        comment_mask[element.first : element.stop] |= element.tag != "section" and (
            sibling_counts[element.parent, element.tag] > 1 or follows_article
        )
    return comment_mask


def _drop_menus(article_lines: Sequence[Line], lines: Sequence[Line]) -> Iterator[Line]:
    """Yield the article's lines, skipping menus and standalone links before or after its text."""
    is_menu = cache(lambda elem: _is_menu(_non_boilerplate_lines(elem, lines)))
    text_indices = [idx for idx, line in enumerate(article_lines) if _is_text(line)]
    first = min(text_indices, default=0)
    last = max(text_indices, default=0)
    for idx, line in enumerate(article_lines):
        if not _is_prose(line):
            container = line.element
            while (
                container.tag not in CONTAINER_TAGS
                and container.stop - container.first == 1
            ):
                container = container.parent
            is_standalone_link = not _is_text(line) and (
                line.element.tag in CONTAINER_TAGS or container.tag in ("body", "html")
            )
            if is_menu(container) or (is_standalone_link and not first < idx < last):
                continue
        yield line


def _is_text(line: Line) -> bool:
    return _is_prose(line) or line.element.tag in HEADING_TAGS


def _is_menu(lines: Sequence[Line]) -> bool:
    """Return whether a container's text is mostly links, ignoring any leading heading."""
    body = lines[1:] if lines and lines[0].element.tag in HEADING_TAGS else lines
    return sum(line.n_plain_chars for line in body) < MIN_PLAIN_SHARE * sum(
        len(line.text) for line in body
    )


def _non_boilerplate_lines(element: Element, lines: Sequence[Line]) -> list[Line]:
    return [
        line
        for line in lines[element.first : element.stop]
        if not line.element.is_furniture
    ]


def _is_markup_heavy(lines: Sequence[Line]) -> bool:
    """Return whether all lines are directly inside a ``<div>`` and average more than two tags each."""
    return all(line.element.tag == "div" for line in lines) and sum(
        line.n_tags for line in lines
    ) > 2 * len(lines)


def _is_call_to_action(lines: Sequence[Line]) -> bool:
    is_single_div_line = len(lines) == 1 and lines[0].element.tag == "div"
    return is_single_div_line and lines[0].n_plain_chars < (1 - MAX_LINK_SHARE) * len(
        lines[0].text
    )
