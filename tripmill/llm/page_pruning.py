"""Extract a page's main text by pruning DOM subtrees, using site-level node importance scores."""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from tripmill.llm.html_dom import PROSE_CONTAINER_TAGS, Element

# Tags, and tokens in ids, classes and roles, that commonly mark the boilerplate around an article.
BOILERPLATE_TAGS = {"nav", "menu", "header", "footer", "aside", "form"}
BOILERPLATE_NAMES = set("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager search
    header masthead banner topbar footer contentinfo copyright sidebar aside complementary widget
    notice cookie cookies consent alert popup modal newsletter subscribe signup login
    ad ads advert adverts advertisement sponsor sponsored promo share sharing social related recommended
    comment comments reply replies respond discussion
    """.split())

# A subtree counts as template if its importance is more than this far below that of the page's core node.
TEMPLATE_MARGIN = 0.5

# The more styles a node has, the less weight its content gets relative to its style diversity.
ATTENUATION = 0.9

FIXED_CONTENT = 0.05
MAX_LINK_DENSITY = 0.6


class Importance(NamedTuple):
    """How much a node varies across its site, from 0 to 1. The defaults describe a node seen on only one page."""

    styles: int = 1
    presentation: float = 0.0
    content: float = 1.0


class MainText(NamedTuple):
    """A page's main text, with counts of the characters removed as site template and then as markup boilerplate."""

    text: str
    template_chars: int
    furniture_chars: int


def _count_direct_chars(element: Element) -> int:
    return sum(len(text) for _, text in element.blocks)


def _with_ancestors(
    elements: Sequence[Element], selected: set[Element]
) -> set[Element]:
    for element in reversed(elements[1:]):
        if element in selected:
            selected.add(element.parent)
    return selected


def _with_descendants(
    elements: Sequence[Element], selected: set[Element]
) -> set[Element]:
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def _composite_importance(
    elements: Sequence[Element], importance: Mapping[Element, Importance]
) -> tuple[dict[Element, float], Counter[Element]]:
    """Return each subtree's importance and character count. Style diversity can only raise the content score."""
    composite = {}
    char_counts = Counter()
    weighted_sums = Counter()
    for element in reversed(elements):
        node = importance[element]
        direct_chars = _count_direct_chars(element)
        char_counts[element] += direct_chars
        content_score = (weighted_sums[element] + direct_chars * node.content) / max(
            char_counts[element], 1
        )
        composite[element] = content_score + (
            1 - ATTENUATION**node.styles
        ) * node.presentation * (1 - content_score)
        char_counts[element.parent] += char_counts[element]
        weighted_sums[element.parent] += char_counts[element] * composite[element]
    return composite, char_counts


def _classify_by_markup(
    elements: Sequence[Element], char_counts: Mapping[Element, int]
) -> tuple[set[Element], set[Element]]:
    """Return the boilerplate nodes and the article nodes, as identified by the page's markup.

    A marked node that wraps the article, such as ``<div class="with-sidebar">``, is not boilerplate.
    """
    with_headline = _with_ancestors(
        elements, {element for element in elements if element.has_headline}
    )
    articles = {element for element in elements if element.tag in ("main", "article")}
    in_article = _with_descendants(elements, set(articles))
    dominant = {
        element
        for element in with_headline
        if 2 * char_counts[element] > char_counts[elements[0]]
    }
    known_wrappers = {
        element for element in elements if element.tag in ("body", "main")
    } | articles & with_headline
    wrappers = _with_ancestors(elements, known_wrappers | dominant)

    def is_boilerplate(element: Element) -> bool:
        if element in wrappers or element in in_article and element in with_headline:
            return False
        return element.tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(
            element.names
        )

    boilerplate = _with_descendants(elements, set(filter(is_boilerplate, elements)))
    articles -= boilerplate
    headline_articles = {
        element for element in articles & with_headline if element.tag == "article"
    }
    if (
        not articles & with_headline
        and 2 * max(map(char_counts.get, articles), default=0)
        <= char_counts[elements[0]]
    ):
        articles = {element for element in articles if element.tag == "main"}
    article_nodes = _with_descendants(elements, headline_articles or articles)
    return (
        boilerplate | set(elements) - article_nodes if article_nodes else boilerplate
    ), article_nodes


def main_text(
    elements: Sequence[Element],
    site_nodes: Mapping[int, Importance],
    site_variety: float,
) -> MainText:
    """Extract the main text by removing low-importance subtrees, then boilerplate identified by markup.

    The page's *core* is the node with the most direct text that varies across the site. It is always kept,
    along with its plain lists and tables, and sets the importance threshold: on a site of identical pages,
    nothing counts as template. Markup rules cover the cases that entropy misses: comments and ads that
    change from page to page, and single-page sites.
    """
    importance = {
        element: site_nodes.get(element.key, Importance()) for element in elements
    }
    composite, char_counts = _composite_importance(elements, importance)
    boilerplate, article_nodes = _classify_by_markup(elements, char_counts)

    def weight(element: Element) -> float:
        return (_count_direct_chars(element) - element.link_chars) * (
            importance[element].content + FIXED_CONTENT / 10
        )

    core = max(
        (e for e in elements if e not in boilerplate and weight(e) > 0),
        key=weight,
        default=None,
    )
    if (
        core
        and not article_nodes
        and importance[core].content < FIXED_CONTENT
        and site_variety > TEMPLATE_MARGIN
    ):
        core = None
    threshold = (importance[core].content if core else site_variety) - TEMPLATE_MARGIN
    protected = {core} - {None}
    for element in elements:
        if (
            element.parent in protected
            and element.tag in PROSE_CONTAINER_TAGS
            and not element.names
        ):
            protected.add(element)
    protected_paths = _with_ancestors(elements, set(protected))
    template = _with_descendants(
        elements,
        {e for e in elements if e not in protected_paths and composite[e] < threshold},
    )

    blocks, template_chars, boilerplate_chars = [], 0, 0
    for element in elements:
        direct_chars = _count_direct_chars(element)
        mostly_links = (
            element not in article_nodes
            and element.link_chars > MAX_LINK_DENSITY * direct_chars
        )
        if element not in protected and (
            element in template or importance[element].content < threshold
        ):
            template_chars += direct_chars
        elif element not in protected and (element in boilerplate or mostly_links):
            boilerplate_chars += direct_chars
        else:
            blocks += element.blocks
    return MainText(
        " ".join(text for _, text in sorted(blocks)), template_chars, boilerplate_chars
    )
