"""A lenient, non-recursive HTML parser that runs in linear time, even on malformed or deeply nested pages."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Void elements have no end tag. Implied tags are ignored because they do not affect where text belongs.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())

# Maps a start tag to (open elements it implicitly closes, containers that limit the search for them).
_AUTO_CLOSE_RULES = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

# Boilerplate is detected by tag name, or by a keyword in the class, id or role attribute.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block, link or boilerplate element. Inline formatting such as ``b`` or ``span`` is merged into its parent."""

    tag: str
    parent: int
    attributes: str = ""
    is_furniture: bool = False


@dataclass(slots=True)
class Page:
    """A parsed page: ``elements`` in document order (body first) and ``runs`` of (element index, block index, text)."""

    elements: list[Element]
    runs: list[tuple[int, int, str]]


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    indicators = {tag} & _BOILERPLATE_TAGS
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            indicators |= _BOILERPLATE_KEYWORDS.intersection(
                map(str.lower, _NAME_TOKEN_PATTERN.findall(value))
            )
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            return True
    # A header inside an article holds its title, so it is not boilerplate.
    return bool(indicators - {"header"} if in_article else indicators)


class _TreeBuilder:
    def __init__(self):
        self.page = Page([Element("body", -1)], [])
        self.open = [("body", 0)]
        self.depths = defaultdict(lambda: [0])
        self.block_depths = [0]
        self.block = 0

    def _deepest(self, tags: tuple[str, ...]) -> int:
        return max(self.depths[tag][-1] for tag in tags)

    def _close(self, depth: int) -> None:
        while depth and len(self.open) > depth:
            tag, _ = self.open.pop()
            self.depths[tag].pop()
            if tag in _BLOCK_TAGS:
                self.block_depths.pop()
                self.block += 1

    def text(self, content: str) -> None:
        if "&" in content:
            content = html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", content))
        self.page.runs.append((self.open[-1][1], self.block, content))

    def start(self, tag: str, attributes: str) -> None:
        if (
            tag in _AUTO_CLOSE_RULES
            and (close_depth := self._deepest(_AUTO_CLOSE_RULES[tag][0]))
            and close_depth > self._deepest(_AUTO_CLOSE_RULES[tag][1])
        ):
            self._close(close_depth)
        if is_block := tag in _BLOCK_TAGS:
            self._close(self.depths["p"][-1])
            self.block += 1
        if tag == "br":
            self.text(" ")
        if tag in _VOID_TAGS or (
            tag != "a" and not is_block and attributes.endswith("/")
        ):
            return
        element_index = self.open[-1][1]
        is_boilerplate = bool(
            attributes or tag in _BOILERPLATE_TAGS
        ) and _is_boilerplate(tag, attributes, self._deepest(("article", "main")) > 0)
        if is_block or is_boilerplate or tag == "a":
            self.page.elements.append(
                Element(tag, element_index, attributes, is_boilerplate)
            )
            element_index = len(self.page.elements) - 1
        self.depths[tag].append(len(self.open))
        if is_block:
            self.block_depths.append(len(self.open))
        self.open.append((tag, element_index))

    def end(self, tag: str) -> None:
        depth = self.depths[tag][-1]
        if (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or tag == "a"
            or depth > self.block_depths[-1]
        ):
            self._close(depth)
        self.block += tag == "p"


def parse_html(source: str) -> Page:
    """Parse HTML, dropping comments, scripts, styles and the title. Missing or unmatched end tags are tolerated."""
    builder = _TreeBuilder()
    position = int(source.startswith("\ufeff"))
    for markup in _MARKUP_PATTERN.finditer(source):
        if markup.start() > position:
            builder.text(source[position : markup.start()])
        position = markup.end()
        _, closing_slash, name, attributes = markup.groups()
        if name and (tag := name.lower()) not in _IMPLIED_TAGS:
            if closing_slash:
                builder.end(tag)
            else:
                builder.start(tag, attributes)
    builder.text(source[position:])
    return builder.page
