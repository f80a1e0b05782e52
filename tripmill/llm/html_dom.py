"""Parse possibly malformed HTML into a tree of block-level elements and the text each directly contains."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Elements whose content is not parsed as markup, and elements whose content is excluded from the extracted text.
RAW_TAGS = "script style title textarea noscript noframes noembed iframe".split()
HIDDEN_TAGS = set(
    "template svg select datalist button object canvas audio video dialog".split()
)

# Elements that become tree nodes. Paragraph tags do so only if they have an id, class or role.
LAYOUT_TAGS = set(
    "body div main article header footer nav aside menu form fieldset center details".split()
)
PROSE_CONTAINER_TAGS = set("section hgroup figure ul ol dl table tr td th".split())
PARAGRAPH_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address caption figcaption summary legend".split()
)
BREAK_TAGS = {"br", "hr"}

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_BLOCK_TAGS = LAYOUT_TAGS | PROSE_CONTAINER_TAGS | PARAGRAPH_TAGS
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?][^>]*>?
      | ({"|".join(RAW_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Numeric character references are truncated because Python refuses to parse integers with thousands of digits.
# Eight digits are already outside the Unicode range.
_OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A DOM node. Nodes with the same DOM path on pages of the same site share a ``key``."""

    tag: str
    key: int
    parent: "Element | None" = None
    names: tuple[str, ...] = ()
    hidden: bool = False
    blocks: list[tuple[int, str]] = field(default_factory=list)
    child_labels: dict[str, int] = field(default_factory=dict)
    link_chars: int = 0
    has_headline: bool = False

    def add_child(self, tag: str, attribute_text: str) -> "Element":
        """Create a child node. Container keys include sibling position; paragraphs with the same label share a key."""
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        identifiers = " ".join(
            attributes.get(name, "") for name in ("id", "class", "role")
        )
        names = tuple(part.lower() for part in _NAME_PART.findall(identifiers))
        label = " ".join((tag, *names))
        position = self.child_labels[label] = (
            1 if tag in PARAGRAPH_TAGS else self.child_labels.get(label, 0) + 1
        )
        has_display_none = (
            "display:none" in attributes.get("style", "").replace(" ", "").lower()
        )
        hidden = (
            self.hidden
            or tag in HIDDEN_TAGS
            or "hidden" in attributes
            or has_display_none
        )
        return Element(
            tag, fingerprint(f"{label} {position}", self.key), self, names, hidden
        )


def fingerprint(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of ``text``."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


class _TreeBuilder:
    def __init__(self, site: int) -> None:
        self.elements = [Element("html", fingerprint("html", site))]
        self.stack = [("html", self.elements[0])]
        self.open_tags: Counter[str] = Counter()
        self.pending: list[str] = []
        self.block_count = 0
        self.in_link = False

    def add_text(self, raw: str) -> None:
        element = self.stack[-1][1]
        if not element.hidden:
            self.pending.append(
                html.unescape(_OVERLONG_NUMBER.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            if self.in_link:
                element.link_chars += len(" ".join(self.pending[-1].split()))

    def end_block(self) -> None:
        if self.pending and not self.stack[-1][1].hidden:
            if text := " ".join("".join(self.pending).split()):
                self.stack[-1][1].blocks.append((self.block_count, text))
                self.block_count += 1
            self.pending.clear()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.stack[-1][0] == "p" or self.stack[-1][0] in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close(self.stack[-1][0])
        element = self.stack[-1][1]
        if tag not in PARAGRAPH_TAGS or attributes:
            child = element.add_child(tag, attributes)
            if tag not in PARAGRAPH_TAGS or child.names or child.hidden:
                self.elements.append(element := child)
        element.has_headline |= tag == "h1"
        self.stack.append((tag, element))
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its open descendants. Unmatched end tags are ignored."""
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            if self.stack[-1][0] in _BLOCK_TAGS:
                self.end_block()
                self.in_link = False
            closed_tag, _ = self.stack.pop()
            self.open_tags[closed_tag] -= 1


def parse(page: str, site: int) -> list[Element]:
    """Parse a page into a list of nodes, parents first, with text ``blocks`` numbered in document order.

    Character references are decoded, and whitespace is trimmed and collapsed to single spaces.
    """
    builder = _TreeBuilder(site)
    tokens = _MARKUP.split(page.removeprefix("\ufeff"))
    builder.add_text(tokens[0])
    for closing, tag, attributes, text in zip(
        *(tokens[group::5] for group in range(2, 6))
    ):
        tag = tag and tag.lower()
        if tag == "a":
            builder.in_link = not closing
        elif tag in BREAK_TAGS or closing and tag == "p" and not builder.open_tags[tag]:
            builder.end_block()
        elif closing:
            builder.close(tag)
        elif tag in _BLOCK_TAGS or tag in HIDDEN_TAGS and not attributes.endswith("/"):
            builder.open(tag, attributes)
        if text:
            builder.add_text(text)
    while len(builder.stack) > 1:
        builder.close(builder.stack[-1][0])
    builder.end_block()
    return builder.elements
