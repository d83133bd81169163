"""Parse a web page into an outline: a tree of layout elements plus text blocks in document order.

Parsing is as lenient as a browser's. Authored content tends to use tags without a class or id,
while templates name theirs. An unnamed paragraph or heading, or any unnamed element inside an
article, therefore gets no node of its own: its text is assigned to the enclosing node.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?=[^A-Za-z]))[^>]*>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF_RE = re.compile("&#[0-9]{100,};?")
SCRIPT_DELIMITER_RE = re.compile(r"<!(?=--)|-->|</?script(?=[\s/>])", re.IGNORECASE)

# HTML element categories.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript style textarea title".split()
}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = HEADING_TAGS | set(
    "blockquote br caption dd dt figcaption hr li p pre tbody thead tr".split()
)
BLOCK_TAGS = FLOW_TAGS | set(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup "
    "legend main menu nav ol section summary table td tfoot th ul".split()
)
CELLS = {"caption", "td", "th"}
ROW_GROUPS = {"tbody", "tfoot", "thead"}
LIST_SCOPE_TAGS = BLOCK_TAGS - {"address", "div", "p"}
NON_NESTING_TAGS = {"a", "button"}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, LIST_SCOPE_TAGS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, LIST_SCOPE_TAGS)),
    **dict.fromkeys(["td", "th"], (CELLS, {"table"})),
    "tr": (CELLS | {"tr"}, {"table"}),
    **dict.fromkeys(ROW_GROUPS, (CELLS | {"tr"} | ROW_GROUPS, {"table"})),
}

# Tags, ARIA roles and class name keywords that indicate boilerplate rather than article content.
BOILERPLATE_TAGS = set(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template "
    "video".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply share sidebar signup social sponsor "
    "sponsored subscribe widget".split()
)
ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}

# End tags honoured even inside a table, so an unclosed table in a menu cannot absorb the article.
STRICT_END_TAGS = BOILERPLATE_TAGS | {"article", "form", "header", "main", "table"}

# Prefixes of class names that describe a state or topic rather than the element's purpose.
MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

# Siblings with the same label get distinct keys up to this position. Later ones are treated as
# list items and share a key, as do all paragraphs.
MAX_DISTINCT_SIBLINGS = 8


class Role(Enum):
    """An element's role, inferred from its markup.

    ``FURNITURE`` is boilerplate. ``SUSPECT`` is boilerplate unless it wraps the page.
    """

    PLAIN = auto()
    SECTION = auto()
    MAIN = auto()
    ARTICLE = auto()
    SUSPECT = auto()
    FURNITURE = auto()


@dataclass(slots=True)
class Node:
    """A layout element. Its ``key`` is stable across all pages of the host that contain it."""

    key: int
    parent: int
    label: str
    role: Role
    children: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False


class Outline(NamedTuple):
    """A page's ``nodes`` (root first, parents before children) and ``(node, text)`` blocks."""

    nodes: list[Node]
    blocks: list[tuple[int, str]]


def outline_of(host: str, html: str) -> Outline:
    """Parse a page into an outline, tolerating malformed or deeply nested markup."""
    builder, pos = _OutlineBuilder(host), 0
    while match := MARKUP_RE.search(html, pos):
        builder.text(html[pos : match.start()])
        pos, (is_end_tag, name, attributes) = match.end(), match.groups("")
        tag = name.lower()
        is_self_closing = attributes[-2:] in ("/", " /", '"/', "'/")
        if tag in ("", "html", "head", "body"):
            continue
        if is_end_tag:
            builder.close(tag)
        elif tag in VOID_TAGS or is_self_closing:
            builder.separate(tag)
        elif tag == "script":
            pos = _find_script_end(html, pos)
        elif tag in RAW_TEXT_END_PATTERNS:
            pos = RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        else:
            builder.open(tag, attributes)
    builder.text(html[pos:])
    builder.separate("p")
    return builder.outline


def hash_text(text: str, seed: int = 0) -> int:
    """Return a hash of ``text`` that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _find_script_end(html: str, pos: int) -> int:
    """Return the offset where a script ends, skipping scripts nested inside an HTML comment."""
    in_comment = in_nested_script = False
    for delimiter in SCRIPT_DELIMITER_RE.finditer(html, pos):
        if delimiter[0] == "<!":
            in_comment = True
        elif delimiter[0] == "-->":
            in_comment = in_nested_script = False
        elif not delimiter[0].startswith("</"):
            in_nested_script = in_comment
        elif in_nested_script:
            in_nested_script = False
        else:
            return delimiter.start()
    return len(html)


class _OpenElement(NamedTuple):
    """An open element, the node that owns its text, and the depth of the innermost open block."""

    tag: str
    node: int
    block: int
    in_section: bool
    in_link: bool


class _OutlineBuilder:
    """Builds an outline from a stream of tags and text."""

    def __init__(self, host: str):
        self.outline = Outline([Node(hash_text(host), -1, "body", Role.PLAIN)], [])
        self._stack = [_OpenElement("body", 0, 0, False, False)]
        self._depths = defaultdict(list)
        self._siblings = Counter()
        self._parts: list[str] = []

    def text(self, raw: str) -> None:
        """Append text to the current block."""
        if not raw:
            return
        self._parts.append(
            unescape(OVERLONG_CHAR_REF_RE.sub("\ufffd", raw)) if "&" in raw else raw
        )
        if self._stack[-1].in_link:
            self.outline.nodes[self._stack[-1].node].link_chars += len(
                self._parts[-1].strip()
            )

    def separate(self, tag: str) -> None:
        """End the current block if ``tag`` is block-level."""
        if tag in BLOCK_TAGS:
            self._end_block()

    def open(self, tag: str, attributes: str) -> None:
        """Open an element, first closing any elements that its start tag implicitly ends."""
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close_implied(tag)
        elif tag in NON_NESTING_TAGS and self._depths[tag]:
            self.close(tag)
        parent, depth = self._stack[-1], len(self._stack)
        label, role = _get_label_and_role(tag, attributes, parent.in_section)
        self.outline.nodes[parent.node].children.append(label)
        is_layout = self._is_layout(tag, label, role)
        node = self._new_node(tag, label, role) if is_layout else parent.node
        self.outline.nodes[node].has_headline |= tag == "h1"
        in_section = parent.in_section or role in (
            Role.SECTION,
            Role.MAIN,
            Role.ARTICLE,
        )
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        block_depth = depth if tag in BLOCK_TAGS else parent.block
        self._stack.append(_OpenElement(tag, node, block_depth, in_section, in_link))
        self._depths[tag].append(depth)

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag. Headings match at any level.

        An inline end tag never closes a nested block, and only ``STRICT_END_TAGS`` close a table.
        """
        self.separate(tag)
        depth, scope_depth = len(self._stack) - 1, 0
        if tag != self._stack[-1].tag:
            depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag])
            if tag not in STRICT_END_TAGS:
                scope_depth = (
                    self._innermost(["table"])
                    if tag in BLOCK_TAGS
                    else self._stack[-1].block
                )
        if depth > scope_depth:
            self._close_from(depth)

    def _close_implied(self, tag: str) -> None:
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        while (
            tags_to_close
            and (depth := self._innermost(tags_to_close))
            and depth >= self._innermost(scope_tags)
        ):
            self._close_from(depth)
        enclosing_tag = self._stack[self._stack[-1].block].tag
        if enclosing_tag == "p" or (
            enclosing_tag in HEADING_TAGS and tag in HEADING_TAGS
        ):
            self._close_from(self._stack[-1].block)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of ``tags``, or 0 if none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _is_layout(self, tag: str, label: str, role: Role) -> bool:
        if self._depths["pre"] or self._depths["code"]:
            return role is Role.FURNITURE
        if tag not in BLOCK_TAGS:
            return role not in (Role.PLAIN, Role.SECTION)
        is_content = tag in FLOW_TAGS or self._depths["article"]
        return not (is_content and label == tag and role in (Role.PLAIN, Role.SECTION))

    def _new_node(self, tag: str, label: str, role: Role) -> int:
        self._end_block()
        nodes = self.outline.nodes
        parent = self._stack[-1].node
        self._siblings[parent, label] += 1
        position = (
            1
            if tag in FLOW_TAGS
            else min(self._siblings[parent, label], MAX_DISTINCT_SIBLINGS)
        )
        nodes.append(
            Node(
                hash_text(f"{label} {position}", nodes[parent].key), parent, label, role
            )
        )
        return len(nodes) - 1

    def _close_from(self, depth: int) -> None:
        if self._stack[depth - 1].node != self._stack[-1].node:
            self._end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        node = self._stack[-1].node
        self._parts.clear()
        if text:
            self.outline.blocks.append((node, text))
            self.outline.nodes[node].chars += len(text)


@lru_cache(maxsize=256)
def _get_label_and_role(
    tag: str, attributes: str, in_section: bool
) -> tuple[str, Role]:
    """Return an element's label (its tag plus class and id words, without digits) and role."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_RE.findall(attributes)
    }
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not name.startswith(MODIFIER_PREFIXES)
    ]
    words, id_words = (
        [word.lower() for word in NAME_WORD_RE.findall(names)]
        for names in (" ".join(classes), attrs.get("id", ""))
    )
    # Skip heading ids and multi-word ids within a section: they are anchors derived from content.
    if tag not in HEADING_TAGS and (len(id_words) == 1 or not in_section):
        words += id_words
    return ".".join([tag, *words]), _classify_role(tag, attrs, set(words), in_section)


def _classify_role(
    tag: str, attrs: dict[str, str], words: set[str], in_section: bool
) -> Role:
    aria_role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    if is_hidden or tag in BOILERPLATE_TAGS or aria_role in BOILERPLATE_ROLES:
        return Role.FURNITURE
    if "main" in (tag, aria_role):
        return Role.MAIN
    is_site_header = "header" in {tag, *words} and not (
        in_section or words & ARTICLE_KEYWORDS
    )
    if tag != "h1" and (
        tag == "form" or is_site_header or words & BOILERPLATE_KEYWORDS
    ):
        return Role.SUSPECT
    if "article" in (tag, aria_role):
        return Role.ARTICLE
    return Role.SECTION if tag == "section" or words & ARTICLE_KEYWORDS else Role.PLAIN
