"""Extract the main text of web pages using tag-path ratios.

The method follows Wu, Li, Hu and Wu, "Web news extraction via path ratios" (2013). Blocks with the same tag path
from the root have the same role on a page, and an article's path has long, punctuated text in few containers.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from mailgauge.llm.html_blocks import HEADING_TAGS, Block, Element, parse_text_blocks

# Sentence and clause punctuation in Latin, Chinese, Japanese, Arabic and Indic scripts.
_PUNCTUATION = re.compile("[.,;:!?。、，；：！？،؟।]")
# Smoothing decay factors for propagating a ratio one level down to a child, and one level up to its parent.
_INWARDS, _OUTWARDS = 0.95, 0.25
# Text directly in a generic container is usually a label or note, so it gets only this fraction of the smoothing gain.
_GENERIC = ("div", "section", "td", "article", "main")
_LOOSE_TEXT = 0.3
# The weight of paths outside the element that a page declares as its article.
_OUTSIDE_ARTICLE_WEIGHT = 0.001
# Typical length of a site tagline. The more text there is near a headline, the more likely it is to be the article.
_TAGLINE_CHARS = 40
# A *record*, such as a comment or a teaser, starts with a link, or with a name or date of at most this length.
_RECORD_TAGS = ("div", "section", "article")
_LABEL_CHARS = 60
# The weight of records on a page with a headline, and the decay factor when smoothing into a record.
_RECORD_WEIGHT = 0.25


@dataclass(eq=False)
class _Path:
    """A tag path with aggregate statistics for the text blocks it leads to."""

    number: int
    parent: "_Path | None"
    tag: str
    in_article: bool
    in_record: bool
    named_article: bool
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    elements: set[Element] = field(default_factory=set)

    @property
    def is_prose(self) -> bool:
        return 3 * self.link_chars < 2 * self.chars

    def ratios(self) -> tuple[float, float]:
        """Return text and punctuation per container, favouring long blocks. Comments and teasers span many containers."""
        if not self.is_prose:
            return 0.0, 0.0
        normalizer = (
            len({element.container for element in self.elements}) * self.blocks**0.25
        )
        return (self.chars - self.link_chars) / normalizer, (
            self.marks + 1
        ) / normalizer


def _visit_ancestors(element: Element | None, visited: set[Element]) -> list[Element]:
    """Add an element and its ancestors to ``visited`` and return the newly visited ones, innermost first."""
    newly_visited = []
    while element and element not in visited:
        newly_visited.append(element)
        element = element.parent
    visited.update(newly_visited)
    return newly_visited


def _is_label(block: Block) -> bool:
    is_container_text = block.element.tag in (*_RECORD_TAGS, "header")
    return (
        3 * block.link_chars >= 2 * len(block.text)
        or is_container_text
        and len(block.text) <= _LABEL_CHARS
    )


def _find_repeated_records(blocks: list[Block]) -> set[Element]:
    """Find repeated sibling containers that each hold a label followed by body text, such as comments."""
    visited = set()
    with_label = set()
    with_body = set()
    for block in blocks:
        newly_visited = _visit_ancestors(block.element, visited)
        if _is_label(block):
            with_label.update(newly_visited)
        else:
            _visit_ancestors(block.element, with_body)
    signatures = {
        node: (node.parent, node.tag, node.name)
        for node in with_label & with_body
        if not node.holds_article
    }
    counts = Counter(signatures.values())
    return {
        element
        for element, signature in signatures.items()
        if counts[signature] > 1 and element.tag in _RECORD_TAGS
    }


def _aggregate_tag_paths(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[_Path], list[_Path]]:
    """Return all paths, parents first, and the path of each block. Containers are also distinguished by class."""
    paths: dict[tuple, _Path] = {}
    path_by_element: dict[Element | None, _Path | None] = {None: None}
    records = _find_repeated_records(blocks)
    for element in elements:
        path = parent = path_by_element[element.parent]
        if element.holder is None and not element.muted:
            in_record = element in records or parent is not None and parent.in_record
            path_attrs = (parent, element.tag, element.in_article, in_record)
            path_key = (*path_attrs, "" if element.tag == "p" else element.name)
            path = paths[path_key] = paths.get(path_key) or _Path(
                len(paths), *path_attrs, element.named_article
            )
        path_by_element[element] = path
    for block in blocks:
        path = path_by_element[block.element]
        path.blocks += 1
        path.chars += len(block.text)
        path.link_chars += 0 if path.tag == "h1" else block.link_chars
        path.marks += len(_PUNCTUATION.findall(block.text))
        path.elements.add(block.element)
    return list(paths.values()), [path_by_element[block.element] for block in blocks]


def _iter_ancestors(path: _Path) -> Iterator[_Path]:
    """Yield the ancestors of a path, nearest first."""
    while path := path.parent:
        yield path


def _get_subtree_paths(paths: list[_Path], root: _Path) -> set[_Path]:
    subtree = {root}
    for path in paths:
        if path.parent in subtree:
            subtree.add(path)
    return subtree


def _compute_path_weights(paths: list[_Path]) -> np.ndarray:
    """Compute path weights that favour the declared article element and text near the headline."""
    prose_paths = [path for path in paths if path.is_prose]
    headline = next((path for path in reversed(prose_paths) if path.tag == "h1"), None)
    weights = np.array(
        [_RECORD_WEIGHT if headline and path.in_record else 1.0 for path in paths]
    )
    has_article_markup = (
        headline.in_article
        if headline
        else any(path.in_article for path in prose_paths)
    )
    has_article_markup &= any(path.in_article and not path.in_record for path in paths)
    if has_article_markup:
        weights[[not path.in_article for path in paths]] *= _OUTSIDE_ARTICLE_WEIGHT
    if headline:
        article = next(
            (path for path in _iter_ancestors(headline) if path.tag == "article"), None
        )
        subtree = _get_subtree_paths(paths, article or headline.parent)
        body_chars = sum(
            path.chars
            for path in prose_paths
            if path in subtree and path is not headline
        )
        penalty = _TAGLINE_CHARS / (_TAGLINE_CHARS + body_chars)
        # The rest of a main element may continue the text near the headline, so it is penalized less.
        weights[[path not in subtree for path in paths]] *= (
            penalty**0.5 if has_article_markup and not article else penalty
        )
    return weights


def _smooth_ratios(paths: list[_Path], ratios: list[float]) -> list[float]:
    """Smooth ratios across neighbouring paths so that surrounding text boosts headings, lists and quotes."""
    smoothed = list(ratios)
    for path in reversed(paths[1:]):
        upward_decay = (
            _INWARDS
            if path.parent.tag == "article" or path.tag in ("ul", "ol", "blockquote")
            else _OUTWARDS
        )
        # Text directly in a generic container is evidence for that container, not for its siblings.
        direct_ratio = 0.0 if path.tag in _GENERIC else ratios[path.number]
        smoothed[path.parent.number] = max(
            smoothed[path.parent.number],
            direct_ratio,
            smoothed[path.number] * upward_decay,
        )
    for path in paths[1:]:
        downward_decay = (
            _RECORD_WEIGHT if path.in_record and not path.parent.in_record else _INWARDS
        )
        smoothed[path.number] = max(
            smoothed[path.number], smoothed[path.parent.number] * downward_decay
        )
    return [
        (
            raw_ratio + _LOOSE_TEXT * (smoothed_ratio - raw_ratio)
            if path.tag == "div"
            else smoothed_ratio
        )
        for path, raw_ratio, smoothed_ratio in zip(paths, ratios, smoothed)
    ]


def _include_headings(
    block_paths: list[_Path], keep_mask: list[bool], best_path: _Path
) -> list[bool]:
    """Keep or drop headings along with the text they introduce, since they are too short to score by ratio."""
    ancestors = {best_path, *_iter_ancestors(best_path)}
    keep_mask = list(keep_mask)
    for i, path in enumerate(block_paths):
        if path.is_prose and path.tag == "h1":
            keep_mask[i] |= (
                path.parent in ancestors or path.in_article or path.parent.named_article
            )
        elif path.is_prose and path.tag in HEADING_TAGS and 0 < i < len(keep_mask) - 1:
            keep_mask[i] |= (
                path.parent in ancestors and keep_mask[i - 1] and keep_mask[i + 1]
            )
    # Drop trailing headings in their own container, as they belong to sections that were filtered out.
    indices = list(compress(range(len(keep_mask)), keep_mask))
    while (
        len(indices) > 1
        and (last := block_paths[indices[-1]]).tag in HEADING_TAGS - {"h1"}
        and last.parent not in ancestors
    ):
        keep_mask[indices.pop()] = False
    return keep_mask


def extract_main_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks = parse_text_blocks(html)
    paths, block_paths = _aggregate_tag_paths(elements, blocks)
    text_ratios, punctuation_ratios = (
        np.array([path.ratios() for path in paths]).T * _compute_path_weights(paths)
    ).tolist()
    scores = np.sqrt(
        np.multiply(
            _smooth_ratios(paths, text_ratios),
            _smooth_ratios(paths, punctuation_ratios),
        )
    )
    meets_threshold = (scores >= threshold * scores.max()).tolist()
    keep_mask = [path.is_prose and meets_threshold[path.number] for path in block_paths]
    return "\n".join(
        block.text
        for block in compress(
            blocks, _include_headings(block_paths, keep_mask, paths[scores.argmax()])
        )
    )


def main_text(html: Column | str, threshold: float = 0.5) -> Column:
    """Extract each page's article, excluding menus, headers, footers, sidebars, notices, adverts, forms and comments.

    Text length and punctuation are summed per tag path, smoothed over neighbouring paths and combined into a score.
    Blocks are kept if their path scores at least ``threshold`` times the best score. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are joined with newlines in document order.

    - Null pages, empty pages and pages without an article return an empty string. Malformed HTML is tolerated.
    - Pages are parsed in full, regardless of length or nesting depth.
    - Rows are processed independently, so ids, duplicate rows, extra columns and empty tables need no special handling.
    """

    @F.arrow_udf("string")
    def main_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array(
                (extract_main_text(page.as_py() or "", threshold) for page in pages),
                pa.string(),
            )

    return main_text_udf(F.make_valid_utf8(html))
