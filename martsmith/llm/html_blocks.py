"""Parse a web page into a sequence of leaf text blocks, each with its path of ancestor elements."""

import functools
import html
import re
import zlib
from collections.abc import Sequence
from typing import NamedTuple

# Block-level elements. As in a browser, all other elements, including unknown ones, are inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol option p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Elements that never have content, and elements whose content is not rendered as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_ALWAYS_TRACKED_TAGS = _BLOCK_TAGS | _INVISIBLE_TAGS
# The open elements that each start tag implicitly closes.
_TERMS, _CELLS = ("dt", "dd"), ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}

# Tags and class/id/role keywords that get a dedicated bit in the tag-path vector. All others are hashed.
CONTENT_TAGS = "article main".split()
BOILERPLATE_TAGS = "aside button dialog footer form header label menu nav".split()
OTHER_TAGS = "blockquote dd div dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre section table td th ul".split()
CONTENT_WORDS = "article blog body content entry main post prose story text".split()
BOILERPLATE_WORDS = (
    "ad ads advert advertisement banner bottom breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disclaimer discussion foot footer login masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply search share side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget"
).split()
# An inline element with one of these keywords is not part of the surrounding sentence, so it gets its own block.
ADVERT_WORDS = "ad ads advert advertisement promo sponsor sponsored".split()
_PATH_FEATURES = [
    *(f"<{tag}" for tag in CONTENT_TAGS + BOILERPLATE_TAGS + OTHER_TAGS),
    *CONTENT_WORDS,
    *BOILERPLATE_WORDS,
]
_FEATURE_BITS = {name: 1 << index for index, name in enumerate(_PATH_FEATURES)}
_ADVERT_MASK = sum(_FEATURE_BITS[word] for word in ADVERT_WORDS)
_KEYWORD_MASK = sum(_FEATURE_BITS[word] for word in CONTENT_WORDS + BOILERPLATE_WORDS)
_HASHED_BITS = 16
PATH_BITS = len(_PATH_FEATURES) + _HASHED_BITS

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea)(?=[\s/>])(?![^>]*+(?<=/)>).*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RELEVANT_ATTRIBUTE_RE = re.compile(
    r"hidden|none|(?:class|id|role)\s*+=", re.IGNORECASE
)
# Numeric character references too long to be a code point, which can exceed Python's int conversion limit.
_OVERSIZED_CHARREF_RE = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A text block with feature bitmasks for the elements enclosing all its text (``path``) and its own (``leaf``)."""

    text: str
    path: int
    leaf: int
    depth: int
    parent: int
    link_share: float


class _Element(NamedTuple):
    """An open element. ``block`` is the stack index of the innermost block element, which may be this one."""

    tag: str
    path: int
    leaf: int
    number: int
    parent: int
    unseen: bool
    block: int


def path_bits(tags: Sequence[str], words: Sequence[str] = ()) -> int:
    bits = 0
    for name in (*(f"<{tag}" for tag in tags), *words):
        bits |= (
            _FEATURE_BITS.get(name)
            or 1 << len(_PATH_FEATURES) + zlib.crc32(name.encode()) % _HASHED_BITS
        )
    return bits


class BlockReader:
    """A linear-time HTML parser that accepts any input and closes elements as browsers do in the common cases."""

    def __init__(self) -> None:
        self._describe = functools.lru_cache(4096)(_describe)

    def read(self, page: str) -> list[Block]:
        self._blocks: list[Block] = []
        self._open, self._open_counts = [_Element("", 0, 0, 0, 0, False, 0)], {}
        self._parts: list[str] = []
        self._path, self._linked, self._in_link, self._elements = -1, 0, False, 0
        tokens = _MARKUP_RE.split(page)
        self._text(tokens[0])
        for slash, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if tag:
                self._tag(tag.lower(), bool(slash), attributes)
            self._text(text)
        self._flush()
        return self._blocks

    def _text(self, text: str) -> None:
        if text and not self._open[-1].unseen:
            self._parts.append(
                html.unescape(_OVERSIZED_CHARREF_RE.sub("�", text))
                if "&" in text
                else text
            )
            self._linked += len(text) * self._in_link
            if not text.isspace():
                self._path &= self._open[-1].path

    def _tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag
        if tag == "br":
            self._text(" ")
        elif tag in ("html", "head", "body"):
            self._flush()
        elif is_end_tag:
            self._close(tag)
        elif tag in _VOID_TAGS:
            self._text(" " * (tag not in ("img", "wbr")))
        elif tag in _ALWAYS_TRACKED_TAGS or self._is_followed(tag, attributes):
            self._start(tag, attributes)

    def _is_followed(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element is hidden, has a keyword, or could close a tracked one with its end tag."""
        if "-" in tag or _RELEVANT_ATTRIBUTE_RE.search(attributes):
            bits, hidden = self._describe(tag, attributes)
            if hidden or bits & _KEYWORD_MASK:
                return True
        return bool(self._open_counts.get(tag))

    def _start(self, tag: str, attributes: str) -> None:
        bits, hidden = self._describe(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open[-1].tag not in _ALWAYS_TRACKED_TAGS:
                self._close("p")
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].tag)
        elif attributes.endswith("/"):
            return
        parent = self._open[-1]
        block_index = self._open[-1].block
        if tag in _BLOCK_TAGS or bits & _ADVERT_MASK and not hidden:
            self._end_block()
            block_index = len(self._open)
        self._elements += 1
        path = parent.path | bits
        hidden = parent.unseen or hidden
        self._open.append(
            _Element(
                tag, path, bits, self._elements, parent.number, hidden, block_index
            )
        )
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open_counts.get(tag):
            self._end_block()
        while self._open_counts.get(tag):
            if self._open[-1].block == len(self._open) - 1:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _end_block(self) -> None:
        if not self._open[-1].unseen:
            self._flush()

    def _flush(self) -> None:
        if self._parts:
            raw = "".join(self._parts)
            element = self._open[self._open[-1].block]
            if text := " ".join(raw.split()):
                leaf = element.leaf | self._path & ~element.path
                link_density = min(1.0, self._linked / len(raw))
                self._blocks.append(
                    Block(
                        text,
                        self._path,
                        leaf,
                        element.block + 1,
                        element.parent,
                        link_density,
                    )
                )
            self._parts = []
        self._path, self._linked, self._in_link = -1, 0, False


def _describe(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's feature bitmask and whether it is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = [values.get(name, "") for name in ("class", "id", "role")] + [tag] * (
        "-" in tag
    )
    words = [word.lower() for word in _NAME_WORD_RE.findall(" ".join(names))]
    hidden = (
        tag in _INVISIBLE_TAGS
        or "hidden" in values
        or bool(_HIDDEN_STYLE_RE.search(values.get("style", "")))
    )
    return path_bits([tag] * (tag in _BLOCK_TAGS), words), hidden
