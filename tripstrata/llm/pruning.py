"""Prune a page's low-importance DOM subtrees using scores from its site style tree."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from tripstrata.llm.dom import PROSE_TAGS, Element, Page

# Tags and class name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav object select svg".split()
)
_BOILERPLATE_PATTERN = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|footer|header|hidden|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination"
    r"|popup|promo|related|repl(?:y|ies)|share|sidebar|social|sponsor\w*|subscribe)(?![a-z])"
)
_ATTENUATION = 0.9


class Importance(NamedTuple):
    """A node's variability across its site, from 0 to 1. Defaults apply to nodes seen on one page."""

    content: float = 1.0
    presentation: float = 1.0
    styles: int = 1


@dataclass(frozen=True)
class PruningConfig:
    """Pruning thresholds, relative to the main container (the element with the most informative text).

    A subtree is pruned if its composite importance is below ``min_importance`` times the main
    container's. Subtrees outside the main content are also pruned if they have less than
    ``min_information`` times its informative text. Cross-page variation cannot detect user comments,
    or any boilerplate on a single-page site, so ``markup_hints`` assigns zero importance to subtrees
    marked up as menus, ads, comments and similar.
    """

    min_importance: float = 0.5
    min_information: float = 0.2
    markup_hints: bool = True


def main_text(
    page: Page, importance: Sequence[Importance], pruning: PruningConfig
) -> str:
    """Return the text blocks left after pruning, one per line. ``importance`` has one entry per element."""
    elements = page.elements
    has_headline = _subtree_contains_tag(elements, "h1")
    boilerplate = (
        _find_boilerplate(elements, has_headline) if pruning.markup_hints else set()
    )
    blocks = [block for block in page.blocks if block.element not in boilerplate]

    chars = [0] * len(elements)
    direct_info = [0.0] * len(elements)
    for element, text, non_link_ratio in blocks:
        chars[element] += len(text)
        direct_info[element] += len(text) * non_link_ratio * importance[element].content
    composite, subtree_info, prose_info = _score_branches(
        elements, importance, chars, direct_info
    )

    main_container = max(
        (i for i, e in enumerate(elements) if _is_prose_container(e)),
        key=prose_info.__getitem__,
    )
    main_path = _path_to(main_container, elements)
    content_root = next(
        (i for i in reversed(main_path) if elements[i].tag == "article"), main_container
    )
    path_labels = {elements[i].parent: elements[i].label for i in main_path}
    importance_threshold = pruning.min_importance * composite[main_container]
    info_threshold = pruning.min_information * subtree_info[main_container]

    # Plain paragraphs in a retained subtree are kept even if they repeat across the site.
    retained, wrappers = {i for i in main_path if i >= content_root}, {
        i for i in main_path if i < content_root
    }
    for i, element in enumerate(elements):
        is_important = composite[i] >= importance_threshold
        if element.parent in retained:
            if is_important or (element.tag in PROSE_TAGS and not element.names):
                retained.add(i)
        elif element.parent in wrappers and i not in wrappers and is_important:
            is_continuation = element.label == path_labels[
                element.parent
            ] and not _is_unnamed_container(element)
            is_headline = has_headline[i] and not has_headline[content_root]
            if subtree_info[i] >= info_threshold or is_continuation or is_headline:
                retained.add(i)
    retained |= {
        i
        for i in wrappers
        if direct_info[i] >= max(info_threshold, importance_threshold * chars[i])
    }
    return "\n".join(block.text for block in blocks if block.element in retained)


def _score_branches(
    elements: Sequence[Element],
    importance: Sequence[Importance],
    chars: list[int],
    direct_info: list[float],
) -> tuple[list[float], list[float], list[float]]:
    """Return each subtree's composite importance and informative character counts (total and prose).

    The prose count excludes nested containers. Composite importance is a weighted average of a node's
    presentation and content importance; the more styles it has, the more weight presentation gets.
    """
    chars = list(chars)
    weighted = list(direct_info)
    subtree_info = list(direct_info)
    prose_info = list(direct_info)
    composite = [0.0] * len(elements)
    for i in range(len(elements) - 1, -1, -1):
        element = elements[i]
        content_weight = (
            _ATTENUATION ** importance[i].styles if element.children else 1.0
        )
        content_score = weighted[i] / chars[i] if chars[i] else 0.0
        composite[i] = (
            content_weight * content_score
            + (1 - content_weight) * importance[i].presentation
        )
        if i:
            chars[element.parent] += chars[i]
            weighted[element.parent] += chars[i] * composite[i]
            subtree_info[element.parent] += subtree_info[i]
            prose_info[element.parent] += (
                0.0 if _is_prose_container(element) else prose_info[i]
            )
    return composite, subtree_info, prose_info


def _is_prose_container(element: Element) -> bool:
    """Return whether an element is a container of paragraphs rather than a paragraph itself."""
    return element.tag not in PROSE_TAGS or (
        element.tag == "td" and bool(element.children)
    )


def _is_unnamed_container(element: Element) -> bool:
    return element.tag in ("div", "td", "tr", "table") and not element.names


def _path_to(target: int, elements: Sequence[Element]) -> list[int]:
    path = [target]
    while path[-1]:
        path.append(elements[path[-1]].parent)
    return path[::-1]


def _subtree_contains_tag(elements: Sequence[Element], tag: str) -> list[bool]:
    contains_tag = [element.tag == tag for element in elements]
    for i in range(len(elements) - 1, 0, -1):
        contains_tag[elements[i].parent] |= contains_tag[i]
    return contains_tag


def _find_boilerplate(
    elements: Sequence[Element], has_headline: Sequence[bool]
) -> set[int]:
    """Return the indices of elements in subtrees whose markup indicates boilerplate.

    A form or a class like ``with-sidebar`` that encloses the headline or ``main`` is kept as a page wrapper.
    """
    has_main = _subtree_contains_tag(elements, "main")
    boilerplate, in_content = set(), set()
    for i, element in enumerate(elements):
        tag, parent = element.tag, element.parent
        if parent in in_content or tag in ("article", "main"):
            in_content.add(i)
        strong_hint = (
            parent in boilerplate
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and i not in in_content)
        )
        weak_hint = tag in ("form", "header") or (
            element.names and _BOILERPLATE_PATTERN.search(element.names)
        )
        if strong_hint or (weak_hint and not has_headline[i] and not has_main[i]):
            boilerplate.add(i)
    return boilerplate
