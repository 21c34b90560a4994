"""Locate a page's main content and identify boilerplate from its HTML markup."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache

from ledgersieve.llm.html_tree import HEADINGS, Element, Page

# Tags, ARIA roles and common class name words that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form label menu nav noscript object select svg
    template video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer
    masthead menu menubar modal nav navbar navigation newsletter notice pagination popup promo
    related search share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Words that only describe position or layout, as in "comment-list" or "ad-slot".
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content entry form
    inline inner item left link links list main outer page panel post posts reader right section
    side signup site slot stories story text thread top unit user wrap wrapper""".split()
)
_PARAGRAPH_TAGS = HEADINGS | {"p", "pre", "blockquote"}
# Minimum character count for a block without paragraphs to qualify as prose.
_PROSE_CHARS = 80

_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-social" describe content, not the element's role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


@dataclass
class Markup:
    """Page elements grouped by the role their markup indicates. All sets are empty by default.

    ``furniture`` holds definite boilerplate, identified by tag, role or an unambiguous class or id,
    plus all its descendants. ``suspects`` holds possible boilerplate, whose class or id combines a
    boilerplate keyword with other words.
    """

    furniture: set[Element] = field(default_factory=set)
    suspects: set[Element] = field(default_factory=set)
    articles: set[Element] = field(default_factory=set)
    mains: set[Element] = field(default_factory=set)
    headlines: set[Element] = field(default_factory=set)

    @classmethod
    def of(cls, page: Page) -> "Markup":
        markup = cls()
        in_article = set()
        in_main = set()
        in_code = set()
        for element in page.elements[1:]:
            (role, is_suspect), parent = (
                _classify_element(element.tag, element.attributes),
                element.parent,
            )
            if is_suspect:
                markup.suspects.add(element)
            if element.tag in ("pre", "code") or parent in in_code:
                in_code.add(element)
            if role == "named":
                is_in_sentence = element.chars < element.block.own_chars
                role = None if is_in_sentence or element in in_code else "furniture"
            elif role == "header" and parent not in in_article:
                role = (
                    "headline"
                    if parent in in_main and element.has_heading
                    else "furniture"
                )

            if parent in markup.furniture:
                markup.furniture.add(element)
            elif role == "furniture":
                if parent in in_article or not _wraps_content(element, page):
                    markup.furniture.add(element)
            elif role == "headline":
                markup.headlines.add(element)
            elif role == "main" and _has_non_link_text(element):
                markup.mains.add(element)
            elif (
                role == "article"
                and _has_non_link_text(element)
                and parent not in in_article
            ):
                markup.articles.add(element)

            if role == "article" or parent in in_article:
                in_article.add(element)
            if role == "main" or parent in in_main:
                in_main.add(element)
        return markup

    def content(self, page: Page, recurring: set[Element]) -> set[Element]:
        """Return the articles, falling back to the main elements if the articles are only teasers.

        An untitled article is excluded if it recurs across the site, or if it is possible
        boilerplate and follows another article. Articles count as teasers if none has a title and
        the rest of the main element contains more text.
        """
        later_articles = sorted(self.articles, key=lambda article: article.first)[1:]
        suspects = recurring | with_descendants(page, self.suspects).intersection(
            later_articles
        )
        articles = {
            a for a in self.articles if a.has_title or a not in suspects
        } or self.articles
        if not self.mains:
            return articles
        in_main = with_descendants(page, self.mains)
        articles = (articles & in_main) or articles
        remainder = (
            in_main - self.furniture - with_descendants(page, self.articles | recurring)
        )
        has_most_text = _count_non_link_chars(
            with_descendants(page, articles)
        ) >= _count_non_link_chars(remainder)
        has_title = any(
            article.has_title and article in in_main for article in articles
        )
        if (
            articles
            and (has_title or has_most_text)
            and (articles <= in_main or not _has_paragraph_text(remainder))
        ):
            return articles if has_title else articles | (self.headlines - recurring)
        return self.mains


def find_densest_content(
    page: Page, excluded: set[Element], suspects: set[Element]
) -> set[Element]:
    """Select the element with the most text in its own paragraphs; ``suspects`` get 1/4 weight."""
    weights: Counter[Element] = Counter()
    for element in page.elements[1:]:
        if element.own_chars and element not in excluded:
            container = (
                element.parent.block if element.tag in _PARAGRAPH_TAGS else element
            )
            weights[container] += _count_non_link_chars([element]) * (
                1 if element in suspects else 4
            )
    return {element for element, weight in weights.most_common(1) if weight}


def with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    result = set(elements)
    if result:
        for element in page.elements:
            if element.parent in result:
                result.add(element)
    return result


def is_link_list(element: Element) -> bool:
    return element.block is element and 2 * element.link_chars > element.chars


def is_prose(element: Element) -> bool:
    """Return whether an element looks like prose: inline text, paragraphs, or a long block."""
    has_body_text = (
        element.has_paragraph or element.has_heading or element.chars >= _PROSE_CHARS
    )
    return element.block is not element or (has_body_text and not is_link_list(element))


@lru_cache(maxsize=4096)
def kind_of(tag: str, attribute_text: str) -> bytes:
    """Return a signature of the tag and class words, stable across pages that share a template."""
    classes = _parse_attributes(attribute_text).get("class", "")
    return " ".join([tag, *_NAME_WORD.findall(classes)]).encode()


def _has_non_link_text(element: Element) -> bool:
    return element.chars > element.link_chars


def _has_paragraph_text(elements: Iterable[Element]) -> bool:
    return any(
        element.tag == "p" and _has_non_link_text(element) for element in elements
    )


def _count_non_link_chars(elements: Iterable[Element]) -> int:
    return sum(max(element.own_chars - element.link_chars, 0) for element in elements)


def _wraps_content(element: Element, page: Page) -> bool:
    """Return whether an element that looks like boilerplate actually wraps the main content.

    Some frameworks wrap the whole page in a form, and some layouts are named after the sidebar.
    """
    is_form = element.tag == "form"
    has_most_text = 2 * element.chars > page.elements[0].chars
    has_title = element.has_title or (is_form and element.has_heading)
    has_article_text = has_most_text and has_title and element.has_paragraph
    return element.has_main or (is_form and element.has_article) or has_article_text


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)
    }


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attribute_text: str) -> tuple[str | None, bool]:
    """Return an element's role and whether its class or id marks it as possible boilerplate."""
    attributes = _parse_attributes(attribute_text)
    aria_role = attributes.get("role", "").lower()
    is_hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
        attributes.get("style", "")
    )
    if tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_WORDS or is_hidden:
        return "furniture", False
    # Ignore ids on headings and inline text, as they usually repeat the text instead of a role.
    name_attrs = (
        ("class",) if tag in HEADINGS or tag in ("a", "span") else ("class", "id")
    )
    names = _MODIFIER_CLASS.sub(
        "", " ".join(attributes.get(attr, "") for attr in name_attrs)
    )
    word_sets = [
        {word.lower() for word in _NAME_WORD.findall(name)} for name in names.split()
    ]
    qualifier_sets = [
        words - _BOILERPLATE_WORDS for words in word_sets if words & _BOILERPLATE_WORDS
    ]
    if any(qualifiers <= _LAYOUT_WORDS for qualifiers in qualifier_sets):
        return "named", False
    is_header = tag == "header" or (
        tag not in HEADINGS and any("header" in w for w in word_sets)
    )
    content_roles = (role for role in ("article", "main") if role in (tag, aria_role))
    return next(content_roles, "header" if is_header else None), bool(qualifier_sets)
