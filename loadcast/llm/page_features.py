"""Feature extraction and weak labels for the block classifier.

A block's feature vector consists of its hashed tag path, its hashed words and its layout features.

Training needs no manual annotation. Many pages distinguish the article from boilerplate in their
markup, and those hints are used as labels. Each training page is augmented with a copy that has the
hints stripped, so the network also learns to classify by text, links and neighbouring blocks alone.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loadcast.llm.page_blocks import Block, Element
from loadcast.llm.support import arrays
from loadcast.llm.support.words import split_words

# Tags, and keywords in classes, ids and roles, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer label menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer"
    " form gdpr header login masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup promo recommended related replies reply respond search share sharing side"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure body text, as opposed to layout containers.
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

PATH_WIDTH, WORD_WIDTH = 128, 32

# Classes such as "has-sidebar" or "tag-social" describe the page and not the element.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LINK_DENSITY_THRESHOLD = 0.8
# When scoring article containers, text is down-weighted for its container's parent and boosted if
# its container also holds the headline, especially when that headline matches the page title.
_GRANDPARENT_WEIGHT = 0.6
_HEADLINE_BONUS = 2
_TITLE_BONUS = 10


class LayoutFeatures(NamedTuple):
    """Features describing a block's position in the page, its type and its text statistics."""

    in_furniture: bool
    in_article: bool
    beside_article: bool
    in_densest: bool
    is_headline: bool
    is_paragraph: bool
    link_share: float
    log_length: float

    @property
    def is_content(self) -> bool:
        """The weak label inferred from the markup."""
        in_content_region = (
            self.in_article
            or not self.beside_article
            and (self.in_densest or self.is_headline)
        )
        is_link_list = (
            self.link_share > _LINK_DENSITY_THRESHOLD and not self.is_paragraph
        )
        return in_content_region and not self.in_furniture and not is_link_list


FEATURE_WIDTH = PATH_WIDTH + WORD_WIDTH + len(LayoutFeatures._fields)


class PageFeatures(NamedTuple):
    """The text, hashed tag path bitmask and layout features of each block in a page."""

    texts: list[str]
    paths: list[int]
    layouts: list[LayoutFeatures]


def extract_page_features(blocks: list[Block], elements: list[Element]) -> PageFeatures:
    """Extract the text, tag path and layout features of each block in a page."""
    tokens = {element: _tokenize_element(element) for element in elements}
    boilerplate = _find_boilerplate(blocks, elements, tokens)
    prose_blocks = [block for block in blocks if block.element not in boilerplate]
    article = _find_descendants(
        elements, _find_articles(prose_blocks, elements, tokens)
    )
    densest = _find_descendants(
        elements, _find_densest_container(prose_blocks, elements)
    )

    paths = {None: 0}
    for element in elements:
        paths[element] = paths[element.parent] | _hash_to_bits(tokens[element])
    features = PageFeatures([], [], [])
    for block in blocks:
        element, tag = block.element, block.element.tag
        features.texts.append(block.text)
        features.paths.append(paths[element] | _hash_to_bits([f">{tag}"]))
        features.layouts.append(
            LayoutFeatures(
                element in boilerplate,
                element in article and element not in boilerplate,
                bool(article) and element not in article,
                element in densest and element not in boilerplate,
                _is_headline(block),
                tag == "p" or tag in HEADINGS,
                block.link_share,
                math.log(len(block.text)) / 8,
            )
        )
    return features


def strip_markup_hints(elements: list[Element]) -> None:
    """Clear every element's `names` and replace layout container tags with `div`, in place."""
    for element in elements:
        element.names = ""
        if element.tag not in PROSE_TAGS and element.tag not in ("html", "body"):
            element.tag = "div"


def vectorize_blocks(pages: Sequence[PageFeatures]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with `FEATURE_WIDTH` features per block, and the row offsets of the pages."""
    texts, paths, layouts = (
        [item for page in pages for item in page[k]] for k in range(3)
    )
    packed = b"".join(path.to_bytes(PATH_WIDTH // 8) for path in paths)
    path_vectors = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(
        -1, PATH_WIDTH
    )

    words = split_words(*arrays.from_binary(pa.array(texts, pa.large_string())))
    n_words = np.diff(words.offsets)
    bin_ids = arrays.segment_ids(n_words) * WORD_WIDTH + (
        words.hashes % WORD_WIDTH
    ).view(np.int64)
    counts = np.bincount(bin_ids, minlength=len(texts) * WORD_WIDTH).reshape(
        -1, WORD_WIDTH
    )

    layout_vectors = np.array(layouts, np.float32).reshape(
        -1, len(LayoutFeatures._fields)
    )
    feature_groups = [
        path_vectors / 4,
        counts / np.maximum(n_words, 1)[:, None],
        2 * layout_vectors,
    ]
    offsets = arrays.lengths_to_offsets([len(page.texts) for page in pages])
    return np.concatenate(feature_groups, axis=1, dtype=np.float32), offsets


def _tokenize_element(element: Element) -> tuple[str, ...]:
    if not element.names:
        return (element.tag,)
    return element.tag, *map(
        str.lower, _NAME_WORD.findall(_STATE_CLASS.sub("", element.names))
    )


def _hash_to_bits(tokens: Sequence[str]) -> int:
    bits = 0
    for token in tokens:
        bits |= 1 << zlib.crc32(token.encode()) % PATH_WIDTH
    return bits


def _is_headline(block: Block) -> bool:
    return block.element.tag == "h1" or block.repeats_title and not block.link_share


def _prose_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _prose_length_by_element(
    blocks: list[Block], elements: list[Element]
) -> dict[Element, float]:
    lengths = defaultdict(float)
    for block in blocks:
        lengths[block.element] += _prose_length(block)
    for element in reversed(elements):
        lengths[element.parent] += lengths[element]
    return lengths


def _find_descendants(elements: list[Element], roots: set[Element]) -> set[Element]:
    descendants = set(roots)
    for element in elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _find_ancestors(elements: list[Element], leaves: set[Element]) -> set[Element]:
    ancestors = set(leaves)
    for element in reversed(elements):
        if element in ancestors:
            ancestors.add(element.parent)
    return ancestors


def _find_boilerplate(
    blocks: list[Block], elements: list[Element], tokens: dict[Element, tuple[str, ...]]
) -> set[Element]:
    """Return the elements marked as boilerplate by tag or keyword, and their descendants.

    Keywords are ignored on elements that wrap most of the page or contain the article's headline.
    """
    lengths = _prose_length_by_element(blocks, elements)
    main_ancestors = _find_ancestors(
        elements, {el for el in elements if el.tag in ("h1", "main")}
    )
    landmark_descendants = _find_descendants(
        elements, {el for el in elements if el.tag in ("article", "main")}
    )
    headings = (block for block in blocks if block.element.tag == "h1")
    headline_ancestors = _find_ancestors(
        elements,
        {
            b.element
            for b in headings
            if b.repeats_title or b.element in landmark_descendants
        },
    )

    def is_boilerplate(element: Element) -> bool:
        if element.tag in BOILERPLATE_TAGS:
            return True
        if element.tag in ("html", "body") or BOILERPLATE_WORDS.isdisjoint(
            tokens[element]
        ):
            return False
        wraps_page = element in main_ancestors and 2 * lengths[element] > lengths[None]
        return not (wraps_page or element in headline_ancestors)

    return _find_descendants(elements, set(filter(is_boilerplate, elements)))


def _find_articles(
    prose_blocks: list[Block],
    elements: list[Element],
    tokens: dict[Element, tuple[str, ...]],
) -> set[Element]:
    """Return the `article` elements, excluding short teasers, or fall back to the `main` region."""
    lengths = _prose_length_by_element(prose_blocks, elements)
    non_empty = [el for el in elements if lengths[el]]
    candidates = (
        [el for el in non_empty if el.tag == "article"]
        or [el for el in non_empty if el.tag == "main"]
        or [
            el
            for el in non_empty
            if "main" in tokens[el] and 2 * lengths[el] > lengths[None]
        ]
    )
    max_length = max(map(lengths.get, candidates), default=0)
    return {element for element in candidates if 4 * lengths[element] >= max_length}


def _find_densest_container(
    prose_blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Find the container with the most prose. A leaf `div` with one block counts as a paragraph."""
    n_blocks = Counter(block.element for block in prose_blocks)
    parents = {element.parent for element in elements}
    containers = {}
    for element in elements:
        is_text = (
            element.tag in PROSE_TAGS
            or n_blocks[element] == 1
            and element not in parents
        )
        containers[element] = (
            containers.get(element.parent, element) if is_text else element
        )
    scores = defaultdict(float)
    for block in prose_blocks:
        container = containers[block.element]
        scores[container] += _prose_length(block)
        scores[container.parent or container] += _GRANDPARENT_WEIGHT * _prose_length(
            block
        )
    headlines = [block for block in prose_blocks if _is_headline(block)]
    if headline := max(headlines, key=lambda block: block.repeats_title, default=None):
        container = containers[headline.element]
        siblings = (
            block for block in prose_blocks if containers[block.element] is container
        )
        body_length = sum(
            _prose_length(block) for block in siblings if block is not headline
        )
        scores[container] += (
            _TITLE_BONUS if headline.repeats_title else _HEADLINE_BONUS
        ) * body_length
    return {max(scores, key=scores.get)} if scores else set()
