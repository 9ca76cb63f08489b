"""Extract ancestor, text and position features from a page's leaf blocks as input to `chain_crf`."""

import re
from bisect import bisect
from collections import Counter
from itertools import accumulate

from formbook.llm.html_blocks import HEADINGS, Block, Element, Page

# Keywords commonly used in tags, classes, ids and roles to identify page regions.
REGION_WORDS = {
    "article": "article articlebody entry post story prose",
    "main": "main content primary text",
    "header": "header masthead topbar banner branding logo",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar toc skip",
    "sidebar": "aside sidebar side rail complementary widget widgets secondary",
    "related": "related recommended recommendations popular trending teaser teasers more",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "notice": "notice cookie cookies consent gdpr alert dialog alertdialog modal popup overlay paywall disclaimer",
    "form": "form fieldset button newsletter subscribe signup login search cta",
    "share": "share sharing social tags byline meta",
    "comments": "comment comments commentlist reply replies respond responses discussion thread feedback",
    "footer": "footer foot contentinfo colophon copyright legal bottom",
}
REGION_OF_WORD = {
    word: region for region, words in REGION_WORDS.items() for word in words.split()
}
CONTENT_REGIONS = frozenset({"article", "main"})
LAYOUT_REGIONS = frozenset({"header", "menu", "sidebar", "advert", "form"})
# Modifier classes describe a state or topic rather than the element's role.
MODIFIER = re.compile(r"(?<!\S)(?:has|with|without|no|is|tag|category)[-_]\S*")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
PAGE_TAGS = frozenset({"", "html", "body"})
# These tags only structure text, so their blocks are attributed to the enclosing container.
TEXT_TAGS = HEADINGS | set(
    "p pre ul ol li dl dt dd blockquote figure figcaption table thead tbody tr".split()
)
# Above this length, a block after the headline is treated as the lead paragraph rather than a byline.
LEAD_CHARS = 60
LENGTH_BINS = (12, 30, 70, 160, 400)
LINK_DENSITY_BINS = (0.01, 0.3, 0.7)
SAME_PARENT, SAME_CONTAINER, SAME_REGION, ELSEWHERE = EDGE_KINDS = range(4)


def extract_block_features(page: Page) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and the kind of edge linking it to the previous block."""
    if not page.blocks:
        return [], []
    headline_idx = _find_headline(page)
    regions = _assign_regions(page, headline_idx)
    containers = _assign_containers(page)
    densest = _find_densest_container(page, regions, containers, headline_idx)
    article_root = _lowest_common_ancestor(densest, headline_idx)
    densest_has_headline = headline_idx is not None and article_root is densest
    densest_regions = CONTENT_REGIONS & regions[densest]
    dominant_markup = _dominant_markup(
        page.blocks[densest.first : densest.end], containers
    )
    region_feature_cache = {}
    features, edges = [], []
    for idx, block in enumerate(page.blocks):
        element = block.element
        container = containers[block.element]
        block_regions = regions[element]
        if block_regions not in region_feature_cache:
            region_feature_cache[block_regions] = _region_features(
                block_regions, densest_regions
            )
        position = (
            "before"
            if idx < densest.first
            else "after" if idx >= densest.end else "within"
        )
        zone = f"{position}/{_container_relation(container, densest, containers)}"
        link_density_bin = bisect(LINK_DENSITY_BINS, block.link_chars / len(block.text))
        features.append(
            [
                *region_feature_cache[block_regions],
                *_text_features(block),
                f"tag={element.tag},usual={_markup_signature(element, container) == dominant_markup}",
                f"tag={element.tag}",
                f"parent={element.parent.tag if element.parent else ''}",
                f"zone={zone}",
                f"zone={zone},titled={densest_has_headline}",
                f"side={position},titled={densest_has_headline}",
                f"side={position},in_story={article_root.first <= idx < article_root.end}",
                f"zone={zone},links={link_density_bin}",
                f"headline={'none' if headline_idx is None else (idx > headline_idx) - (idx < headline_idx)}",
            ]
        )
        edges.append(
            _edge_kind(
                page.blocks[max(idx - 1, 0)].element, element, regions, containers
            )
        )
    return features, edges


def _container_relation(
    container: Element, densest: Element, containers: dict[Element, Element]
) -> str:
    """Classify a container's relationship to the densest container."""
    if container.tag in PAGE_TAGS:
        return "whole page" if container is densest else "page"
    if container is densest:
        return "core"
    if containers[container.parent] is not containers.get(densest.parent):
        return "other"
    has_same_markup = (container.tag, container.names) == (densest.tag, densest.names)
    return (
        "twin"
        if has_same_markup and (densest.names or densest.tag == "section")
        else "beside"
    )


def _lowest_common_ancestor(element: Element, headline_idx: int | None) -> Element:
    """Return the smallest element that contains both `element` and the headline."""
    while headline_idx is not None and not element.first <= headline_idx < element.end:
        element = element.parent
    return element


def _region_features(
    block_regions: frozenset[str], densest_regions: frozenset[str]
) -> list[str]:
    """Return features for the regions enclosing a block and the densest container's regions that exclude it."""
    category = (
        "furniture"
        if block_regions - CONTENT_REGIONS
        else "content" if block_regions else "unnamed"
    )
    return [
        f"setting={category}",
        *sorted(f"in={name}" for name in block_regions),
        *sorted(f"out={name}" for name in densest_regions - block_regions),
    ]


def _text_features(block: Block) -> list[str]:
    text = block.text
    features = [
        f"length={bisect(LENGTH_BINS, len(text))}",
        f"sentence={text[-1] in '.!?。…”'}",
    ]
    if "©" in text:
        features.append("copyright")
    return features


def _markup_signature(element: Element, container: Element) -> tuple[str, bool, bool]:
    """Return the element's tag, whether it has any names, and whether it is a direct child of its container."""
    return element.tag, bool(element.names), element.parent is container


def _dominant_markup(
    blocks: list[Block], containers: dict[Element, Element]
) -> tuple[str, bool, bool]:
    """Return the markup signature with the highest character count."""
    char_counts: Counter[tuple[str, bool, bool]] = Counter()
    for block in blocks:
        char_counts[_markup_signature(block.element, containers[block.element])] += len(
            block.text
        )
    return max(char_counts, key=char_counts.get)


def _edge_kind(
    previous: Element,
    current: Element,
    regions: dict[Element, frozenset[str]],
    containers: dict[Element, Element],
) -> int:
    if regions[previous] != regions[current]:
        return ELSEWHERE
    if containers[previous] is not containers[current]:
        return SAME_REGION
    return SAME_PARENT if previous.parent is current.parent else SAME_CONTAINER


def _find_headline(page: Page) -> int | None:
    """Return the block index of the heading that best matches the title, falling back to the longest h1, then h2."""
    candidates = [
        (
            len(block.text) * (block.text in page.title),
            -int(block.element.tag[1]),
            len(block.text),
            idx,
        )
        for idx, block in enumerate(page.blocks)
        if block.element.tag in ("h1", "h2")
        or (block.element.tag in HEADINGS and block.text == page.title)
    ]
    return max(candidates)[-1] if candidates else None


def _assign_regions(
    page: Page, headline_idx: int | None
) -> dict[Element, frozenset[str]]:
    """Map each element to the named regions that contain it.

    An element with the headline and nearly all the text is a page wrapper, even if marked as a form or sidebar.
    """
    char_offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    regions = {page.elements[0]: frozenset()}
    for element in page.elements[1:]:
        words = [element.tag]
        if element.names and element.tag not in PAGE_TAGS:
            words += map(str.lower, NAME_WORD.findall(MODIFIER.sub("", element.names)))
        own_regions = {REGION_OF_WORD[word] for word in words if word in REGION_OF_WORD}
        if (
            own_regions
            and headline_idx is not None
            and element.first <= headline_idx < element.end - 1
        ):
            if (
                char_offsets[element.end] - char_offsets[element.first]
                > 0.8 * char_offsets[-1]
            ):
                own_regions -= LAYOUT_REGIONS
        regions[element] = (
            regions[element.parent] | own_regions
            if own_regions
            else regions[element.parent]
        )
    return regions


def _assign_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its nearest container (possibly itself), skipping text tags and single-block wrappers."""
    containers = {page.elements[0]: page.elements[0]}
    for element in page.elements[1:]:
        is_wrapper = element.end - element.first == 1 and element.tag not in (
            "article",
            "main",
        )
        inherits_container = is_wrapper or element.tag in TEXT_TAGS
        containers[element] = (
            containers[element.parent] if inherits_container else element
        )
    return containers


def _find_densest_container(
    page: Page,
    regions: dict[Element, frozenset[str]],
    containers: dict[Element, Element],
    headline_idx: int | None,
) -> Element:
    """Return the container with the most non-link text, giving extra weight to article and lead containers."""
    lead_blocks = (
        [] if headline_idx is None else page.blocks[headline_idx + 1 : headline_idx + 4]
    )
    lead_paragraph = next(
        (
            block
            for block in lead_blocks
            if len(block.text) - block.link_chars > LEAD_CHARS
        ),
        None,
    )
    lead_containers = {
        containers[block.element]
        for block in (*lead_blocks[:1], lead_paragraph)
        if block
    }
    container_scores: Counter[Element] = Counter()
    sibling_scores: Counter[tuple[Element, str, str]] = Counter()
    for block in page.blocks:
        block_regions = regions[block.element]
        weight = (
            0.001
            if block_regions - CONTENT_REGIONS
            else 30 if "article" in block_regions else 5 if block_regions else 1
        )
        if containers[block.element] in lead_containers:
            weight *= 8
        container = containers[block.element]
        score = weight * (len(block.text) - block.link_chars + 1)
        container_scores[container] += score * (
            0.2 if container.tag in PAGE_TAGS else 1
        )
        if container.parent and regions[container.parent] == regions[container]:
            sibling_scores[
                containers[container.parent], container.tag, container.names
            ] += score
    # An article may be split across siblings with the same markup, in which case their parent is its container.
    for (parent, tag, _), score in sibling_scores.items():
        if parent.tag not in PAGE_TAGS:
            container_scores[parent] += score * (0.9 if tag == "section" else 0.3)
    return max(container_scores, key=container_scores.get)
