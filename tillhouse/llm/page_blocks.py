"""Parse an HTML page into text blocks within scored containers."""

import re
from collections import Counter
from html.parser import HTMLParser

# Tag categories: void elements, containers of other blocks, and block-level elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTAINER_TAGS = frozenset("article body center div main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table th tr ul""".split()
)
# Maps a start tag to the elements with optional end tags that it implicitly closes.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate indicators: tags, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer header iframe menu nav noscript object script select
    style svg template textarea title video""".split()
)
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies footer header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)
# On these tags and their descendants, a class or id describes text ("comment" in code), not layout.
TEXT_TAGS = frozenset("code h1 h2 h3 h4 h5 h6 pre".split())
# Main content keywords, and class prefixes that only indicate a state or topic.
CONTENT_WORDS = frozenset("article content entry main post story".split())
STATE_WORDS = frozenset("category has is no tag with without".split())

PARENT_SHARE = 0.75
"""Fraction of a container's text score that propagates to its parent."""
CONTENT_BONUS = 1.5
MENU_LINKS, MENU_LINK_SHARE = 3, 0.9
"""Minimum link count and link density for a list or container to be classified as a menu."""
MAX_PATH_DEPTH = 12
"""Maximum number of containers in a path. The innermost ones are kept."""

_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WORD_WITH_DIGIT = re.compile(r"[^\W_]*\d[^\W_]*")


class Element:
    """An HTML element with subtree statistics. `first` and `stop` delimit its text fragments."""

    def __init__(
        self, tag: str, attributes: dict, parent: "Element | None", first: int
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.first = first
        self.stop = first
        self.chars = self.link_chars = self.links = 0
        self.credit = 0.0
        self.has_title = tag in ("h1", "main")
        self.classes, words = [], set()
        self.is_clutter = tag in BOILERPLATE_TAGS
        if attributes:
            self.classes = [
                c for c in (attributes.get("class") or "").split() if _is_stable_name(c)
            ]
            names = " ".join([*self.classes, attributes.get("id") or ""])
            words = {word.lower() for word in _NAME_WORD.findall(names)}
            self.is_clutter |= (
                _is_hidden(attributes) or attributes.get("role") in BOILERPLATE_ROLES
            )
        self.is_text = tag in TEXT_TAGS or bool(parent and parent.is_text)
        self.is_suspect = tag == "form" or not (
            self.is_text or BOILERPLATE_WORDS.isdisjoint(words)
        )
        self.is_content = tag in CONTENT_WORDS or not CONTENT_WORDS.isdisjoint(words)

    @property
    def score(self) -> float:
        """Content score based on text length, excluding links and boilerplate, decayed by depth."""
        return self.credit * (CONTENT_BONUS if self.is_content else 1)

    def path(self) -> str:
        """Return the path of container tags and classes to this element, with numbers masked."""
        segments, element = [], self
        while element and len(segments) < MAX_PATH_DEPTH:
            if element.tag in CONTAINER_TAGS and element.tag != "body":
                classes = sorted(
                    {
                        _WORD_WITH_DIGIT.sub("#", name.lower())
                        for name in element.classes
                    }
                )
                segments.append(".".join([element.tag, *classes]))
            element = element.parent
        return "/" + "/".join(reversed(segments))


class Page(HTMLParser):
    """A parsed HTML page. Tolerates missing or unmatched end tags and any nesting depth."""

    def __init__(self, html: str) -> None:
        super().__init__()
        # Text fragments in document order, with None marking block boundaries.
        self._pieces: list[str | None] = []
        self._elements = [Element("body", {}, None, 0)]
        self._open, self._open_blocks = self._elements[:], self._elements[:]
        self._open_tags = Counter()
        # Unlike browsers, the parser rejects unknown marked sections and overlong character refs.
        self.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html.replace("<![", "<!?[")))
        self.close()
        self._close(self._elements[0])
        self._drop_clutter()

    def containers(self) -> list[Element]:
        """Return the non-boilerplate containers in document order."""
        return [
            e for e in self._elements if e.tag in CONTAINER_TAGS and not e.is_clutter
        ]

    def best(self) -> Element:
        """Return the highest-scoring container, breaking ties by document order."""
        return max(self.containers(), key=lambda element: element.score)

    def text(self, containers: list[Element]) -> str:
        """Return the text of containers given in document order.

        Whitespace is collapsed within blocks, and blocks are separated by blank lines.
        """
        blocks, offset = [[]], 0
        for container in containers:
            for fragment in [
                *self._pieces[max(container.first, offset) : container.stop],
                None,
            ]:
                if fragment is None:
                    blocks.append([])
                else:
                    blocks[-1].append(fragment)
            offset = max(offset, container.stop)
        return "\n\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            while self._open_blocks[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._open_blocks[-1])
            self._pieces.append(None)
        elif tag == "br":
            self._pieces.append(" ")
        if tag not in VOID_TAGS:
            element = Element(tag, dict(attrs), self._open[-1], len(self._pieces))
            self._elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag] > 0:
            self._close(
                next(element for element in reversed(self._open) if element.tag == tag)
            )
        elif tag == "p":
            self._pieces.append(None)

    def handle_data(self, data: str) -> None:
        self._pieces.append(data)
        element = self._open[-1]
        num_chars = len(data.strip())
        element.chars += num_chars
        if self._open_tags["a"]:
            element.link_chars += num_chars
        else:
            element.credit += num_chars

    def _close(self, target: Element) -> None:
        """Close an element and any of its descendants that are still open."""
        element = None
        while element is not target:
            element = self._open.pop()
            element.stop = len(self._pieces)
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self._pieces.append(None)
            if (parent := element.parent) and not element.is_clutter:
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.links += element.links + (element.tag == "a")
                parent.has_title |= element.has_title

    def _drop_clutter(self) -> None:
        """Clear boilerplate text and propagate the remaining scores to ancestor elements."""
        root, *elements = self._elements
        for element in elements:
            if element.parent.is_clutter:
                element.is_clutter = True
            elif element.is_clutter or _is_boilerplate(element, root):
                element.is_clutter = True
                self._pieces[element.first : element.stop] = [""] * (
                    element.stop - element.first
                )
        for element in reversed(elements):
            if not element.is_clutter:
                weight = PARENT_SHARE if element.tag in CONTAINER_TAGS else 1
                element.parent.credit += weight * element.credit


def _is_boilerplate(element: Element, root: Element) -> bool:
    if element.tag in ("html", "body", "main"):
        return False
    if element.is_suspect:
        # Some sites wrap the whole page in a form, or in a class such as "sidebar-layout".
        return not (element.has_title and 2 * element.chars > root.chars)
    is_container_or_list = element.tag in CONTAINER_TAGS or element.tag in ("ul", "ol")
    is_link_dense = element.link_chars >= MENU_LINK_SHARE * element.chars
    return is_container_or_list and is_link_dense and element.links >= MENU_LINKS


def _is_hidden(attributes: dict) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _is_stable_name(name: str) -> bool:
    return name.partition("-")[0].lower() not in STATE_WORDS
