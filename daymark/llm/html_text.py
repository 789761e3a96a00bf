"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

Each line is scored by its ratio of non-link text to tags. The ratios are smoothed with a Gaussian kernel, so that
consecutive paragraphs boost each other while an isolated notice or a comment in its own box keeps a low score.
K-means clustering with k=2 then gives the threshold for *dense* lines. The content region is the element with the most
dense text, and a box inside it is kept only if it also contains a dense line.

Markup alone does not exclude text. An element's boilerplate penalty (``doubt``) divides its density, so penalized text
is still selected if the page has nothing denser.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.html_lines import HEADING_TAGS, ROOT_TAGS, Element, Line, read_lines
from daymark.llm.words import encode_utf8

_SIGMA, _RADIUS = 1.0, 3
_KERNEL = np.exp(-0.5 * (np.arange(-_RADIUS, _RADIUS + 1) / _SIGMA) ** 2)
_KERNEL /= _KERNEL.sum()
# Maximum factor by which smoothing can raise a line's ratio, so that neighbors cannot make an all-markup line dense.
_GREATEST_LIFT = 4
# Score multiplier for dense text in a container that includes the page's headline.
_HEADLINE_BONUS = 4


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main text of each row's ``html``, replacing any existing column of that name.

    Rows are processed independently, so duplicates and nulls in other columns pass through, and empty input returns
    no rows. Pages that are null, empty or entirely explicit boilerplate produce an empty string. Malformed markup is
    parsed on a best-effort basis, pages are never truncated, and ties between regions go to the first.
    """

    @F.arrow_udf("string")
    def extract_text(html: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.decode(errors="replace")) for page in encode_utf8(html)],
            pa.string(),
        )

    return pages.withColumn("text", extract_text("html"))


def main_text(html: str) -> str:
    """Return a page's article text in document order, with character references decoded and whitespace collapsed."""
    lines = read_lines(html)
    ratios = np.array(
        [max(len(line.text) - line.link_chars, 0) / max(line.tags, 1) for line in lines]
    )
    if not any(
        ratio and not line.element.is_furniture for line, ratio in zip(lines, ratios)
    ):
        return ""
    # Take the square root so that a few very long paragraphs do not dominate the rest.
    densities = np.sqrt(
        smoothed(ratios, lines) / [line.element.doubt for line in lines]
    )
    dense_lines = [
        line
        for line, is_dense in zip(lines, densities >= two_means_threshold(densities))
        if is_dense
    ]
    regions = _find_content_regions(
        dense_lines, {line.element.holder for line in lines if line.element.tag == "h1"}
    )
    return " ".join(
        line.text
        for line in _select_article_lines(
            lines, regions, {line.element.box for line in dense_lines}
        )
    )


def smoothed(ratios: np.ndarray, lines: list[Line]) -> np.ndarray:
    """Apply Gaussian smoothing to the ratios in log space. Each line contributes only to lines within its own box."""
    indices = np.arange(len(lines))
    log_ratios = np.log1p(ratios)
    means = np.zeros(len(lines))
    box_starts, box_ends = np.array(
        [(line.element.box.first_line, line.element.box.last_line) for line in lines]
    ).T
    for offset, weight in enumerate(_KERNEL, start=-_RADIUS):
        in_box = (box_starts <= indices + offset) & (indices + offset <= box_ends)
        means[indices[in_box] + offset] += weight * log_ratios[in_box]
    return np.minimum(np.expm1(means), _GREATEST_LIFT * ratios)


def two_means_threshold(values: np.ndarray) -> float:
    """Return the midpoint of two k-means centroids (Lloyd's algorithm), initialized at zero and the maximum value."""
    values = np.append(values, 0)
    threshold, seen = values.max() / 2, set()
    while threshold > 0 and threshold not in seen:
        seen.add(threshold)
        is_upper = values >= threshold
        threshold = (values[is_upper].mean() + values[~is_upper].mean()) / 2
    return threshold


def _find_content_regions(
    dense_lines: list[Line], headline_containers: set[Element]
) -> set[Element]:
    """Return the container with the most dense text, plus similar siblings that have dense text or a headline.

    If its parent directly contains dense prose, return the parent instead. An article or an unnamed top-level div
    that contains the headline is considered complete and is returned alone.
    """
    scores, containers = Counter(), {}
    for line in dense_lines:
        if line.element not in containers:
            containers[line.element] = _find_container(line.element)
        container = containers[line.element]
        has_headline = container.has_headline and container.tag not in ROOT_TAGS
        scores[container] += (
            len(line.text)
            * (_HEADLINE_BONUS if has_headline else 1)
            / line.element.doubt
        )
    best = max(scores, key=scores.get)
    prose_containers = {
        element.holder for element in containers if element.tag not in HEADING_TAGS
    }
    if (
        best.tag != "article"
        and best.parent
        and best.parent in prose_containers
        and best.parent.tag not in ROOT_TAGS
    ):
        return {best.parent}
    is_top_level_div = (
        best.tag == "div" and not best.names and best.parent.tag in ROOT_TAGS
    )
    if best.has_headline and (best.tag == "article" or is_top_level_div):
        return {best}
    return {
        element
        for element in (*scores, *(headline_containers if best.names else ()))
        if element.kind == best.kind
    }


def _find_container(element: Element) -> Element:
    """Return the enclosing ``<article>`` if any, otherwise the nearest container, skipping single-block wrappers."""
    if element.article and element.article.tag == "article":
        return element.article
    element = element.holder or element
    while (
        element.parent
        and element.plain_lines < 2
        and (element.has_twin or element.parent.plain_lines < 2)
    ):
        element = element.parent
    return element


def _select_article_lines(
    lines: list[Line], regions: set[Element], dense_boxes: set[Element]
) -> list[Line]:
    """Select the regions' own lines and those of their dense boxes, prepending a headline found just before them."""

    def should_keep(element: Element) -> bool:
        box = element.box
        is_headline = element.tag == "h1" and not element.is_furniture
        return (
            box in dense_boxes
            or box in regions
            or not box.lies_in(regions)
            or is_headline
        )

    region_indices = [
        index for index, line in enumerate(lines) if line.element.lies_in(regions)
    ]
    selected = [index for index in region_indices if should_keep(lines[index].element)]
    # Drop trailing headings that are followed only by rejected boxes.
    while (
        len(selected) > 1
        and selected[-1] < region_indices[-1]
        and lines[selected[-1]].element.tag in HEADING_TAGS
    ):
        selected.pop()
    if not any(region.has_headline for region in regions):
        preceding = range(max(selected[0] - _RADIUS, 0), selected[0])
        selected[:0] = [
            index
            for index in preceding
            if _is_headline(lines[index], lines[selected[0]], index == preceding[-1])
        ][-1:]
    return [lines[index] for index in selected]


def _is_headline(line: Line, first_line: Line, is_adjacent: bool) -> bool:
    """Return whether ``line`` is the headline of the article that starts at ``first_line``.

    An ``<h1>`` that precedes another heading may be the site name instead.
    """
    is_headline = (
        line.element.tag == "h1" and line.element.doubt <= first_line.element.doubt
    )
    return is_headline and (
        first_line.element.tag not in HEADING_TAGS
        or (is_adjacent and line.has_own_words)
    )
