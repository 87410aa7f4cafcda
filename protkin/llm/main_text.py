"""Extract the main text of a web page using tag-path ratios (based on Wu et al., 2013 and 2016).

An article's blocks share a few root-to-leaf tag paths, which contain long, punctuated text. Each
path's ratios are combined into one score, smoothed over its neighbors in the DOM tree and in
document order, and compared with a threshold. Paths marked up as boilerplate, such as menus, ads
or comments, are excluded first. Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from protkin.llm.html_blocks import HEADINGS, Element, Page
from protkin.llm.tasks import with_computed_columns
from protkin.llm.texts import sanitize_text

# A path counts as content if its smoothed score is at least this fraction of the best path's.
THRESHOLD = 0.5

# Tags, and words in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disclaimer discussion foot
    footer header login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply responses share sharing side sidebar signup social sponsor
    sponsored subscribe teaser toolbar topbar widget""".split()
)
# Modifiers such as "has-sidebar" describe an element's context rather than its own role.
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile("[.,;:!?、。，；：！？،؟।]")
_LAYOUT_TAGS = frozenset("article body center div form main section td".split())
_NEIGHBOUR_WEIGHT = 0.15
# Score multipliers for paths inside an article element and inside the headline's container.
_ARTICLE_PRIOR = 4
_HEADLINE_PRIOR = 3
# If an article element has a headline, outside paths need this many blocks, however short it is.
_COMPETING_BLOCKS = 3


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the main text of each full page as ``text``, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed to one space. The
    text is empty for null, empty or boilerplate-only pages. Paths with equal scores are all kept
    or all dropped. Unclosed and unmatched tags are tolerated at any depth.
    """
    return with_computed_columns(
        pages, sanitize_text(html_col), _extract_main_text_batch, "text string"
    )


def extract_main_text(html: str) -> str:
    """Return the main text of a single HTML page."""
    page = Page(html, lambda element: bool(_boilerplate_markers(element)))
    paths = _tag_paths(page)
    blocks = [
        (block, paths[block.element]) for block in page.blocks if block.element in paths
    ]
    for block, path in blocks:
        path.nodes += 1
        path.linked += block.linked
        path.length += len(block.text) - block.linked
        path.punctuation += len(_PUNCTUATION.findall(block.text))
    scores = _smooth_path_scores(
        [path for path, _ in groupby(path for _, path in blocks)]
    )
    return "\n".join(block.text for block, path in blocks if scores[path] >= THRESHOLD)


@dataclass(eq=False, slots=True)
class _Path:
    """A tag path with aggregated block statistics. ``region`` is the path of its container."""

    tag: str
    parent: "_Path | None"
    region: "_Path | None"
    in_article: bool
    under_headline: bool
    elements: int = 0
    nodes: int = 0
    length: int = 0
    linked: int = 0
    punctuation: int = 0

    @property
    def mostly_links(self) -> bool:
        return self.linked > self.length and self.tag != "h1"

    def fused(self) -> float:
        """Score the path by the geometric mean of its total and per-node length and punctuation.

        Text spread over many repeated containers, such as comments and teasers, is penalized.
        """
        punct_count = 1 + self.punctuation
        mean = (
            self.length
            * self.length
            / self.nodes
            * punct_count
            * punct_count
            / self.nodes
        ) ** 0.25
        mean /= self.region.elements**0.25
        prior = _ARTICLE_PRIOR**self.in_article * _HEADLINE_PRIOR**self.under_headline
        return 0.0 if self.mostly_links else mean * prior


def _smooth_path_scores(ordered_paths: list[_Path]) -> Counter[_Path]:
    """Return each path's smoothed score relative to the best, given paths in document order."""
    raw_scores = {path: path.fused() for path in ordered_paths}
    if any(
        path.in_article and path.under_headline and raw_scores[path]
        for path in raw_scores
    ):
        outside_paths = (
            path for path in raw_scores if not (path.in_article or path.under_headline)
        )
        raw_scores |= {
            path: 0.0 for path in outside_paths if path.nodes < _COMPETING_BLOCKS
        }
    if not any(raw_scores.values()):
        return Counter()
    # Smooth over the DOM tree: headings, lists and quotations get the same score as the paragraphs
    # in their container, or in the repeated containers on either side of them.
    best_score = max(raw_scores.values())
    region_scores = Counter()
    for path, score in raw_scores.items():
        # Boost competing containers inside an article and penalize those far from the headline.
        relative_score = (score / best_score) ** (
            0.5 if path.in_article else 1 if path.under_headline else 2
        )
        container = path.region
        for region in (
            (container, container.parent.region)
            if container.elements > 1
            else (container,)
        ):
            region_scores[region] = max(region_scores[region], relative_score)
    scores = [
        0.0,
        *(
            0.0 if path.mostly_links else region_scores[path.region]
            for path in ordered_paths
        ),
        0.0,
    ]
    # Smooth in document order: blend with neighbors; headings inherit from the content that follows.
    smoothed_scores = Counter()
    for i, path in enumerate(ordered_paths, 1):
        neighbor_delta = scores[i - 1] + scores[i + 1] - 2 * scores[i]
        score = scores[i] + _NEIGHBOUR_WEIGHT * neighbor_delta
        lookahead = 3 if path.tag == "h1" else int(path.tag in HEADINGS)
        smoothed_scores[path] = max(
            smoothed_scores[path], score, *scores[i + 1 : i + 1 + lookahead]
        )
    return smoothed_scores


def _tag_paths(page: Page) -> dict[Element, _Path]:
    """Map each non-boilerplate element to its tag path.

    A path segment is a tag plus its class. Layout containers with several blocks but no class are
    keyed by position instead; otherwise a page of bare ``div`` elements would be a single path.
    """
    block_counts, prose_lengths, headline_counts = _subtree_stats(page)
    root = page.elements[0]
    candidates = [
        element
        for element in page.elements
        if headline_counts[element] and prose_lengths[element]
    ]
    headline_containers = set(candidates) - {element.parent for element in candidates}
    paths = {root: _Path("body", None, None, False, False, elements=1)}
    paths_by_key = {}
    paths[root].region = paths[root]
    header_to_article = _article_headers(page)
    for element in page.elements[1:]:
        tag = element.tag
        parent = paths.get(element.parent)
        # An article's own header is boilerplate, except for the headline.
        if parent is None and (article := header_to_article.get(element)):
            parent = (
                paths.get(article)
                if tag == ("h1" if headline_counts[article] else "h2")
                else None
            )
        elif parent is None and tag == "h1":
            grandparent = paths.get(element.parent.parent)
            parent = (
                grandparent
                if grandparent
                and (grandparent.in_article or grandparent.under_headline)
                else None
            )
        # A container with the headline and most of the prose is a page wrapper, whatever its markup.
        is_page_wrapper = (
            headline_counts[element]
            and 2 * prose_lengths[element] > prose_lengths[root]
        )
        if parent is None or _boilerplate_markers(element) and not is_page_wrapper:
            continue
        is_container = tag in _LAYOUT_TAGS and prose_lengths[element] > 0
        is_container = is_container and not (
            tag == "td" and block_counts[element] == 1 and parent.region
        )
        is_container = is_container and not (
            tag == "section" and (parent.in_article or parent.under_headline)
        )
        position = (
            element
            if is_container and block_counts[element] > 1 and not parent.in_article
            else None
        )
        key = (parent, tag, element.attributes.get("class") or position)
        if key not in paths_by_key:
            in_article = (
                tag == "article" or element.attributes.get("itemprop") == "articleBody"
            )
            under_headline = parent.under_headline or element in headline_containers
            in_article = in_article or parent.in_article
            paths_by_key[key] = _Path(
                tag, parent, parent.region, in_article, under_headline
            )
            if is_container:
                paths_by_key[key].region = paths_by_key[key]
        paths[element] = paths_by_key[key]
        paths_by_key[key].elements += 1
    return paths


def _article_headers(page: Page) -> dict[Element, Element]:
    """Map each element in an ``article`` header, at any depth, to that article."""
    header_to_article = {}
    for element in page.elements[1:]:
        if element.parent in header_to_article and _boilerplate_markers(element) <= {
            "header"
        }:
            header_to_article[element] = header_to_article[element.parent]
        elif element.parent.tag == "article" and _boilerplate_markers(element) == {
            "header"
        }:
            header_to_article[element] = element.parent
    return header_to_article


def _subtree_stats(
    page: Page,
) -> tuple[Counter[Element], Counter[Element], Counter[Element]]:
    """Count the blocks, prose characters and headlines in each element's subtree."""
    block_counts, prose_lengths, headline_counts = counters = (
        Counter(),
        Counter(),
        Counter(),
    )
    for block in page.blocks:
        tag = block.element.tag
        block_counts[block.element] += 1
        headline_counts[block.element] += tag == "h1"
        if tag == "p" or tag in _LAYOUT_TAGS:
            prose_lengths[block.element] += len(block.text) - block.linked
    for element in reversed(page.elements[1:]):
        for counter in counters:
            counter[element.parent] += counter[element]
    return counters


def _boilerplate_markers(element: Element) -> frozenset[str]:
    """Return the tag and attribute words, if any, that mark an element as boilerplate."""
    markers = _BOILERPLATE_TAGS & {element.tag}
    if element.tag in HEADINGS or not element.attributes:
        return markers
    attribute_text = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "role")
    )
    words = _NAME_WORD.findall(_MODIFIER.sub("", attribute_text))
    return markers | _BOILERPLATE_WORDS.intersection(map(str.lower, words))


def _extract_main_text_batch(pages: pa.Array) -> list[tuple[str]]:
    return [(extract_main_text(html),) for html in pages.to_pylist()]
