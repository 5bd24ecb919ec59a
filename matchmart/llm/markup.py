"""Parse HTML, even if malformed, into a well-formed tree of block elements and text."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from zlib import crc32

TEXT, PAGE = "#text", "#page"
# Label prefix for elements whose markup identifies them as boilerplate rather than article content.
BOILERPLATE_PREFIX = "!"

# HTML element categories.
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture
    q ruby s samp small span strike strong sub sup time tt u var""".split()
)
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
_SEPARATOR_TAGS = {"html", "head", "body", "hr"}
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I)
    for tag in ("script", "style", "title", "textarea", "noscript", "iframe")
}
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Names with these words, such as "has-sidebar", describe an element rather than identify it.
_QUALIFIER_WORDS = {"category", "has", "no", "tag", "with"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Words that describe only position or shape. Combined with other words, as in "market-share", a
# boilerplate keyword may instead refer to the article's topic.
_LAYOUT_WORDS = set(
    """area bar block body bottom box button buttons container content inline item items left link
    links list main posts right section slot text top unit wrapper""".split()
)
_CONTAINER_TAGS = {"div", "ul", "ol"}
_CONTENT_TAGS = {"article", "main", "h1", "h2", "h3", "h4", "h5", "h6", *_INLINE_TAGS}

_TAG_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?
        |(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.S | re.X,
)
_SERIAL_NUMBER_PATTERN = re.compile(r"([-_]\d+|\d{4,})\b")
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")
# Attributes without any of these words cannot affect an element's label or visibility.
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style", re.I)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


@dataclass(slots=True, eq=False)
class Node:
    """An element or text block, either from one page or merged from ``seen`` occurrences.

    ``chars`` and ``link_chars`` are summed over all occurrences and their descendants.
    ``digest`` is a hash of the contained text, or None if it differs between occurrences. A page
    node is ``titled`` if it is or contains an ``h1`` or ``main`` element.
    """

    label: str
    children: list["Node"] = field(default_factory=list)
    seen: int = 1
    chars: int = 0
    link_chars: int = 0
    digest: int | None = 0
    text: str = ""
    titled: bool = False

    def all(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children[::-1]

    @property
    def tag(self) -> str:
        """The tag name, without the label's class, id or boilerplate prefix."""
        return self.label.partition(".")[0].removeprefix(BOILERPLATE_PREFIX)


def parse(html: str) -> Node:
    """Parse HTML into a block tree, flattening inline markup and skipping scripts and styles."""
    builder, pos = _PageBuilder(), 0
    while tag_match := _TAG_PATTERN.search(html, pos):
        start, end = tag_match.span()
        if start > pos:
            builder.add_text(html[pos:start])
        pos = end
        closing, name, attributes = tag_match.groups()
        if not name or (name := name.lower()) in _VOID_TAGS:
            continue
        if name == "br":
            builder.add_text(" ")
        elif closing or name in _SEPARATOR_TAGS:
            builder.close(name)
        elif name in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).end()
        else:
            builder.open(name, attributes)
    builder.add_text(html[pos:])
    return builder.finish()


class _PageBuilder:
    def __init__(self) -> None:
        self._open, self._tags = [Node(PAGE)], [PAGE]
        self._within = defaultdict(int)
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        self._pieces.append(text := unescape(text))
        if self._in_link:
            self._link_chars += len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = True
        elif tag == "code":
            self._within["code"] += 1
        is_inline = tag in _INLINE_TAGS
        has_relevant_attrs = attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(
            attributes
        )
        if is_inline and (
            not has_relevant_attrs or self._within["pre"] or self._within["code"]
        ):
            return
        in_article = bool(self._within["article"] or self._within["main"])
        if has_relevant_attrs:
            after_title = any(
                node.titled and node.label != PAGE for node in self._open[-2:]
            )
            label = _element_label(tag, attributes, in_article, after_title)
        else:
            label = _build_label(tag, "", False, in_article, False)
        if is_inline and label[0] != BOILERPLATE_PREFIX:
            return
        self._end_text()
        if not is_inline:
            while self._tags[-1] == "p" or self._tags[-1] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end_element()
            self._within["code"] = 0
        if not (attributes.endswith("/") and _SELF_CLOSING_PATTERN.search(attributes)):
            self._open.append(Node(label, [], titled=tag in ("h1", "main")))
            self._tags.append(tag)
            self._within[tag] += 1

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag == "code":
            self._within[tag] = 0
        elif self._within[tag]:
            self._end_text()
            while self._end_element() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self._end_text()

    def finish(self) -> Node:
        self._end_text()
        while len(self._open) > 1:
            self._end_element()
        return self._open[0]

    def _end_text(self) -> None:
        if self._pieces:
            if text := _normalize_whitespace("".join(self._pieces)):
                link_chars = min(self._link_chars, len(text))
                self._attach(
                    Node(TEXT, [], 1, len(text), link_chars, crc32(text.encode()), text)
                )
            self._pieces, self._link_chars = [], 0

    def _end_element(self) -> str:
        self._attach(self._open.pop())
        self._within[self._tags[-1]] -= 1
        return self._tags.pop()

    def _attach(self, node: Node) -> None:
        if node.chars:
            parent = self._open[-1]
            parent.children.append(node)
            parent.titled |= node.titled
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.digest = (parent.digest * 31 + node.digest) % 2**32


def _normalize_whitespace(text: str) -> str:
    # The fast path is safe because space is the only printable whitespace character.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _element_label(
    tag: str, attributes: str, in_article: bool, after_title: bool
) -> str:
    """Return the tag and its first class or id, minus serial numbers, prefixed if boilerplate."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}"
    return _build_label(tag, names, hidden, in_article, after_title)


@lru_cache(maxsize=4096)
def _build_label(
    tag: str, names: str, hidden: bool, in_article: bool, after_title: bool
) -> str:
    name_tokens = [
        re.findall("[a-z]+", re.sub("(?=[A-Z][a-z])", "-", n).lower())
        for n in names.split()
    ]
    name_tokens = [
        set(tokens) for tokens in name_tokens if _QUALIFIER_WORDS.isdisjoint(tokens)
    ]
    all_tokens = set().union(*name_tokens)
    is_site_header = "header" in {tag, *all_tokens} and not (
        in_article or all_tokens & _ARTICLE_WORDS
    )

    hint_contexts = [
        tokens - _BOILERPLATE_WORDS
        for tokens in name_tokens
        if tokens & _BOILERPLATE_WORDS
    ]
    has_strong_hint = any(
        context <= _LAYOUT_WORDS | _ARTICLE_WORDS for context in hint_contexts
    )
    looks_like_content = (
        tag in _CONTENT_TAGS
        or any(tokens and tokens <= _ARTICLE_WORDS for tokens in name_tokens)
        or ((in_article or after_title) and tag not in _CONTAINER_TAGS)
    )
    has_boilerplate_name = has_strong_hint or (
        bool(hint_contexts) and not looks_like_content
    )
    is_boilerplate = (
        hidden or is_site_header or tag in _BOILERPLATE_TAGS or has_boilerplate_name
    )
    return BOILERPLATE_PREFIX * is_boilerplate + ".".join(
        [tag, *_SERIAL_NUMBER_PATTERN.sub("", names).split()[:1]]
    )
