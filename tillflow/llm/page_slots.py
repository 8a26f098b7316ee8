"""Extract a page's article from the variable content (slots) of its host's template."""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from tillflow.llm.html_tokens import CONTAINERS, HEADINGS, Element, Page, TextBlock

_ARTICLE_TAGS = "article", "main"

# The article search descends into a container with at least this share of its parent's text.
_DOMINANT_SHARE = 0.55
# The search stops at a container whose direct child paragraphs hold at least this share.
_OWN_SHARE = 0.1
# Down-weight repeated records, such as comments and teasers, relative to body text.
_RECORD_WEIGHT = 0.2
# A slot with a link density above this threshold is treated as a menu.
_MENU_LINK_SHARE = 0.8


class TemplateToken(NamedTuple):
    """Statistics for one role, aggregated over a host's pages.

    ``slot_chars`` is the per-page average of variable, non-link characters directly in an element.
    """

    is_record: bool
    slot_chars: float
    link_share: float


def _subtree_sums(page: Page, values: Mapping[Element, float]) -> dict[Element, float]:
    sums = defaultdict(float, values)
    for token in reversed(page.tokens[1:]):
        if isinstance(token, Element):
            sums[token.parent] += sums[token]
    return sums


def _within(page: Page, roots: set[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for token in page.tokens:
        if isinstance(token, Element) and token.parent in subtree_elements:
            subtree_elements.add(token)
    return subtree_elements


def _count_plain_chars(texts: list[TextBlock]) -> dict[Element, float]:
    char_counts = defaultdict(float)
    for text in texts:
        char_counts[text.parent] += len(text.text) - text.link_chars
    return char_counts


def _remove_boilerplate(page: Page) -> list[TextBlock]:
    """Return the text blocks outside elements flagged as boilerplate.

    A flagged container holding most of the text and an ``h1`` or ``main`` element is a page
    wrapper, so its flag is ignored. Headings in an article's own header are also kept.
    """
    texts = [token for token in page.tokens if isinstance(token, TextBlock)]
    elements = [token for token in page.tokens if isinstance(token, Element)]
    char_counts = _subtree_sums(page, _count_plain_chars(texts))
    landmark_counts = _subtree_sums(
        page, {e: 1 for e in elements if e.tag in ("h1", "main")}
    )

    def is_wrapper(element: Element) -> bool:
        has_most_text = 2 * char_counts[element] > char_counts[page.root]
        return (
            element.tag in CONTAINERS and landmark_counts[element] > 0 and has_most_text
        )

    boilerplate = _within(
        page, {e for e in elements if e.is_furniture and not is_wrapper(e)}
    )
    for header in elements:
        if header.tag == "header" and header.parent.tag == "article":
            if header.parent not in boilerplate:
                boilerplate -= {
                    child for child in header.children if child.tag in HEADINGS
                }
    return [text for text in texts if text.parent not in boilerplate]


def _slot_weights(
    page: Page, slots: list[TextBlock], template: Mapping[int, TemplateToken]
) -> dict[Element, float]:
    """Estimate the amount of article text in each subtree, using host averages where available."""
    weights = _count_plain_chars(slots)
    role_counts = defaultdict(int)
    for element in weights:
        role_counts[element.role] += 1
    matched = (e for e in page.tokens if isinstance(e, Element) and e.role in template)
    records = _within(
        page, {element for element in matched if template[element.role].is_record}
    )
    for element in weights:
        if element.role in template:
            weights[element] = (
                template[element.role].slot_chars / role_counts[element.role]
            )
        if element in records:
            weights[element] *= _RECORD_WEIGHT
    return _subtree_sums(page, weights)


def _find_article_container(page: Page, weights: Mapping[Element, float]) -> Element:
    node = page.root
    while node.tag != "article":
        candidates = [
            child
            for child in node.children
            if child.tag in CONTAINERS and weights[child]
        ]
        if not candidates:
            break
        best = max(candidates, key=weights.get)
        article_nodes = [child for child in candidates if child.tag in _ARTICLE_TAGS]
        paragraph_weight = sum(
            weights[child] for child in node.children if child.tag == "p"
        )
        if (
            len(article_nodes) == 1
            and weights[article_nodes[0]] >= _OWN_SHARE * weights[node]
        ):
            node = article_nodes[0]
        elif (
            weights[best] >= _DOMINANT_SHARE * weights[node]
            and paragraph_weight < _OWN_SHARE * weights[node]
            and sum(child.role == best.role for child in candidates) == 1
        ):
            node = best
        else:
            break
    return node


def _is_menu(text: TextBlock, template: Mapping[int, TemplateToken]) -> bool:
    if text.parent.tag == "p" or text.parent.tag in HEADINGS:
        return False
    role_stats = template.get(text.parent.role)
    link_share = text.link_chars / len(text.text)
    return (
        min(link_share, role_stats.link_share if role_stats else 1) > _MENU_LINK_SHARE
    )


def _is_all_template(
    page: Page, texts: list[TextBlock], template: Mapping[int, TemplateToken]
) -> bool:
    """Check whether only links vary in ``article``/``main`` text, falling back to the full page."""
    elements = (token for token in page.tokens if isinstance(token, Element))
    article_elements = _within(page, {e for e in elements if e.tag in _ARTICLE_TAGS})
    main_texts = [text for text in texts if text.parent in article_elements] or texts
    return all(
        text.role in template or text.link_chars == len(text.text)
        for text in main_texts
    )


def extract_article_text(page: Page, *templates: Mapping[int, TemplateToken]) -> str:
    """Return the page's headline and the text blocks of its main slots, one per line.

    If all of a host's pages carry the same article, it looks like template text. A template is
    therefore ignored if it leaves no content or matches most of the article container.
    Given several ``templates``, the first one that leaves any content is used.
    """
    texts = _remove_boilerplate(page)
    usable_templates = (
        t for t in templates if t and not _is_all_template(page, texts, t)
    )
    template = next(usable_templates, {})
    texts = [text for text in texts if not _is_menu(text, template)]
    slots = [text for text in texts if text.role not in template]
    weights = _slot_weights(page, slots, template)
    container = _find_article_container(page, weights)
    article_elements = _within(page, {container})
    selected = [text for text in texts if text.parent in article_elements]
    if (
        sum(len(text.text) for text in selected if text.role in template)
        <= weights[container]
    ):
        selected = [text for text in selected if text.role not in template]
    if selected and all(text.parent.tag != "h1" for text in selected):
        preceding = (
            text
            for text in texts[: texts.index(selected[0])]
            if text.role not in template
        )
        selected = [text for text in preceding if text.parent.tag == "h1"][
            -1:
        ] + selected
    return "\n".join(text.text for text in selected)
