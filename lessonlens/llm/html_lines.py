"""Extract lines of text from HTML, including malformed or minified pages."""

import re
from collections import defaultdict
from html import unescape
from string import digits
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
       | (?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
       | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
       | [!?][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LABEL_SPLIT_PATTERN = re.compile(r"[\W_]+|(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_FORM_OR_CONTENT_PATTERN = re.compile(r"</?form\b|<(h1|article|main)\b", re.IGNORECASE)

# HTML tags grouped by their effect on extraction: layout containers, block elements that start a
# new line, void elements, and boilerplate elements whose content is never part of the article.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav td th".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr li ol p pre section summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer iframe label menu nav noscript object select "
    "svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes, where HTML makes end tags optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class names, IDs and roles: boilerplate markers, modifiers that make a label only a
# layout hint ("has-sidebar"), and words that identify the article and its body.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popular popup promo rail recommended related replies reply respond responses "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "trending".split()
)
_MODIFIER_WORDS = frozenset("category has layout no tag with without".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_BODY_WORDS = frozenset("body content main text".split())


class DomContext(NamedTuple):
    """The DOM location of a text node. Elements are identified by source offset; 0 means none."""

    depth: int = 0  # number of enclosing containers
    classes: str = ""  # class attribute of the innermost container
    area: int = 0
    main: int = 0
    article: int = 0
    in_content: bool = False

    @property
    def scope(self) -> int:
        """The element grouping this text with related content: its article, main or container."""
        return self.article or self.main or self.area


class Line(NamedTuple):
    """The text of one block element."""

    text: str
    tag: str
    plain_chars: int  # number of characters outside links
    blanks: int  # number of preceding blank lines left by stripped markup
    place: DomContext


class _Element(NamedTuple):
    """An open element and the parser state that applies to its text."""

    name: str = ""
    block: int = 0  # stack index of the innermost block element
    hidden: bool = False
    link: bool = False
    place: DomContext = DomContext()


def extract_lines(html: str) -> list[Line]:
    """Return the page's text blocks in order, excluding scripts, styles and marked boilerplate."""
    return _LineParser(html).lines()


class _LineParser:
    """A single-pass HTML parser that runs in linear time."""

    def __init__(self, html: str):
        self._html = html
        self._stack = [_Element()]
        self._open = defaultdict(list)
        self._lines = []
        self._pieces = []
        self._previous = _Element()
        self._common_depth = 0

    def lines(self) -> list[Line]:
        position = 0
        for tag in _MARKUP_PATTERN.finditer(self._html):
            self._add_text(self._html[position : tag.start()])
            position = tag.end()
            name = (tag["name"] or "").lower()
            if tag["end"]:
                self._end(name)
            elif name:
                self._start(name, tag["attributes"], position)
        self._add_text(self._html[position:])
        self._end_line()
        return self._lines

    def _add_text(self, text: str) -> None:
        element = self._stack[-1]
        if text and not element.hidden:
            self._pieces.append((_decode_entities(text), element.link))

    def _start(self, name: str, attributes: str, position: int) -> None:
        if name in _BLOCK_TAGS:
            self._end_line()
            tags_to_close = (
                () if name == "br" else ("p", *_IMPLIED_END_TAGS.get(name, ()))
            )
            while self._stack[self._stack[-1].block].name in tags_to_close:
                self._close_from(self._stack[-1].block)
        if name not in _VOID_TAGS and not _is_self_closing(attributes):
            self._open[name].append(len(self._stack))
            self._stack.append(self._element(name, attributes, position))

    def _end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_line()
        if not self._open[name]:
            return
        level = self._open[name][-1]
        is_hidden_root = self._stack[level].hidden and not self._stack[level - 1].hidden
        # An inline formatting end tag, such as </b>, does not close blocks opened inside it.
        if (
            name in _BLOCK_TAGS
            or name == "a"
            or is_hidden_root
            or level > self._stack[-1].block
        ):
            self._close_from(level)

    def _close_from(self, level: int) -> None:
        while len(self._stack) > level:
            self._open[self._stack.pop().name].pop()
        self._common_depth = min(self._common_depth, self._stack[-1].place.depth)

    def _element(self, name: str, attributes: str, position: int) -> _Element:
        parent = self._stack[-1]
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        categories = {name, attrs.get("role")}
        if attrs and name not in ("html", "body", "main"):
            categories |= _classify_attributes(attrs)
        hidden = (
            name in _BOILERPLATE_TAGS
            or "furniture" in categories
            or (
                "header" in categories
                and not (parent.place.article or parent.place.main)
            )
            or (name == "form" and not self._form_wraps_content(position))
        )
        return _Element(
            name,
            block=len(self._stack) if name in _BLOCK_TAGS else parent.block,
            hidden=hidden or (parent.hidden and name != "main"),
            link=parent.link or (name == "a" and "href" in attrs),
            place=_child_context(
                parent.place, name, categories, attrs.get("class", ""), position
            ),
        )

    def _form_wraps_content(self, position: int) -> bool:
        next_match = _FORM_OR_CONTENT_PATTERN.search(self._html, position)
        return bool(next_match and next_match[1])

    def _end_line(self) -> None:
        if not self._pieces:
            return
        pieces, self._pieces = self._pieces, []
        text = " ".join("".join(piece for piece, _ in pieces).split())
        if not text:
            return
        plain_chars = len(text)
        if any(link for _, link in pieces):
            plain_chars = sum(
                sum(map(str.isalnum, piece)) for piece, link in pieces if not link
            )
        block = self._stack[self._stack[-1].block]
        if not plain_chars and block.name == "div":
            return  # Treat a link-only div as a menu or an ad, regardless of its location.
        dom_distance = (
            self._previous.place.depth + block.place.depth - 2 * self._common_depth
        )
        is_paragraph_break = not {self._previous.name, block.name} <= _CONTAINER_TAGS
        blanks = dom_distance + is_paragraph_break if dom_distance else 0
        self._lines.append(Line(text, block.name, plain_chars, blanks, block.place))
        self._previous, self._common_depth = block, block.place.depth


def _child_context(
    context: DomContext, name: str, categories: set[str], classes: str, position: int
) -> DomContext:
    """Return the DOM context inside an element that opens at ``position``."""
    if name in _CONTAINER_TAGS and name != "body":
        context = context._replace(
            depth=context.depth + 1, classes=classes, area=position
        )
    if "article" in categories and not context.article:
        context = context._replace(article=position)
    if "main" in categories:
        context = context._replace(main=position, in_content=True)
    return context._replace(in_content=True) if "content" in categories else context


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except (
        ValueError
    ):  # A numeric reference exceeds Python's digit limit, so treat it as invalid.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def _classify_attributes(attrs: dict[str, str]) -> set[str]:
    """Classify an element's attributes as boilerplate ("furniture"), header, article or content."""
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        return {"furniture"}
    labels = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return set(map(_classify_label, labels.split()))


def _classify_label(label: str) -> str:
    words = {
        word.rstrip(digits).lower() for word in _LABEL_SPLIT_PATTERN.split(label)
    } - {""}
    if words & _MODIFIER_WORDS or {"content", "sidebar"} <= words:
        return ""
    if words & _BOILERPLATE_WORDS:
        return "furniture"
    if "header" in words and not words & _ARTICLE_WORDS:
        return "header"
    if words - _ARTICLE_WORDS - _BODY_WORDS:
        return ""
    if words & _ARTICLE_WORDS:
        return "article"
    return "content" if words & {"main", "content"} else ""
