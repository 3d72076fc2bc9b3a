"""Split an HTML page into leaf blocks: runs of text not interrupted by a block-level tag.

The parser tolerates malformed markup, including unclosed tags and unmatched end tags.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Element categories: elements whose content is not rendered as text, inline elements, void
# elements that end a block, and headings.
_NON_TEXT_TAGS = """audio canvas iframe noembed noframes noscript object script style svg template textarea
    title video"""
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em embed font i img input ins kbd link
    mark meta nobr picture q rp rt ruby s samp small source span strike strong sub sup svg time tt
    u var wbr""".split()
)
_VOID_TAGS = frozenset("area base col frame hr param track".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Inline elements that are included in the tag path when they wrap an entire block.
_WRAPPER_TAGS = ("a", "ins", "small", "span")

# Marker features for the main ``article``, a page that has one, and a page with a ``main`` element.
LEAD, _HAS_LEAD, _HAS_MAIN = "#lead", "#has-lead", "#has-main"

# Open elements that each start tag implicitly closes, in addition to ``p`` and ``head``.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"
    rf"|({'|'.join(_NON_TEXT_TAGS.split())})(?![^\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A trailing slash in an unquoted attribute value is part of the value.
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
_NAME_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Modifiers like "has-sidebar" and "tag-social" describe an element's contents, not its role.
_MODIFIER = re.compile(
    r"(?<![a-z])(?:has|with|without|no|category|tag|overflow)[-_][\w-]*+"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Stems that are also matched inside compound names like "commentlist" and "topnav".
_STEM = re.compile(
    r"advert|banner|breadcrumb|comment(?!a)|consent|content|cookie|footer|header|menu|popup"
    r"|sidebar|sponsor|widget|^related|^nav(?![aey])|nav$|^ads?(?=box|by|sense|slot|unit|wrap)"
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass
class Page:
    """A parsed page: its text blocks in document order and the tree of their tag paths.

    Attributes:
        paths: The path ID of each block. Path 0 is the document root.
        link_chars: The approximate number of link text characters in each block.
        parents, features: For each path, its parent path ID and the features of its last element:
            the tag, followed by dot-prefixed tokens from its class, id and role.
    """

    blocks: list[str] = field(default_factory=list)
    paths: list[int] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [0])
    features: list[tuple[str, ...]] = field(default_factory=lambda: [()])


def parse(html: str) -> Page:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    first, *rest = _MARKUP.split(html)
    parser.text(first)
    for slash, tag, attributes, text in zip(
        *(rest[n::5] for n in range(1, 5)), strict=True
    ):
        if tag:
            parser.tag(tag.lower(), attributes, bool(slash))
        if text:
            parser.text(text)
    parser.end_block()
    page = parser.page
    for path in _find_layout_containers(page):
        page.features[path] = ("div",)
    if article_path := _find_main_article(page):
        page.parents[article_path], page.features[article_path] = 0, ("article", LEAD)
        page.features[0] = (_HAS_LEAD,)
    elif "main" in _get_path_tags(page):
        page.features[0] = (_HAS_MAIN,)
    return page


def _get_path_tags(page: Page) -> list[str]:
    return [features[0] if features else "" for features in page.features]


def _sum_subtrees(page: Page, counts: Counter) -> Counter:
    """Add the counts of all descendants to each path's count, in place, and return ``counts``."""
    for path in range(len(page.parents) - 1, 0, -1):
        counts[page.parents[path]] += counts[path]
    return counts


def _find_main_article(page: Page) -> int | None:
    """Find the first ``article`` with every ``h1``, or with at least one and most of the text.

    It is treated as the main article regardless of its attributes or any unclosed tags before it.
    """
    tags, sizes = _get_path_tags(page), Counter()
    for path, block in zip(page.paths, page.blocks, strict=True):
        sizes[path] += len(block)
    h1_counts = _sum_subtrees(
        page, Counter(path for path, tag in enumerate(tags) if tag == "h1")
    )
    sizes = _sum_subtrees(page, sizes)
    candidates = (
        path for path, tag in enumerate(tags) if tag == "article" and h1_counts[path]
    )
    matches = (
        p for p in candidates if h1_counts[p] == h1_counts[0] or 2 * sizes[p] > sizes[0]
    )
    return next(matches, None)


def _find_layout_containers(page: Page) -> list[int]:
    """Find containers that wrap ``main``, or that wrap an entire page with an ``h1`` and a ``p``.

    These are only used for layout, even if they are forms or are named after a nested sidebar.
    """
    tags = _get_path_tags(page)
    num_blocks = _sum_subtrees(page, Counter(page.paths))
    has_main = _sum_subtrees(
        page, Counter(path for path, tag in enumerate(tags) if tag == "main")
    )
    has_prose = "h1" in tags and "p" in tags
    return [
        path
        for path, tag in enumerate(tags)
        if tag in ("div", "form")
        and (has_main[path] or (has_prose and num_blocks[path] == num_blocks[0]))
    ]


class _BlockParser:
    def __init__(self):
        self.page = Page()
        self._open = [("", 0)]
        self._open_tags = Counter()
        self._known_paths = {}
        self._texts = []
        self._in_link = False
        self._link_chars = 0
        # Features of the inline element wrapping the entire block; None before any text is seen.
        self._wrapper = None
        self._wrapper_depth = 0

    def text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        self._texts.append(text)
        self._link_chars += self._in_link * len(text)
        if not self._wrapper_depth and not text.isspace():
            self._wrapper = ()

    def tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in _WRAPPER_TAGS:
            self._wrap(tag, attributes, is_end_tag)
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            self._texts.append(" ")
        elif tag not in _INLINE_TAGS:
            if self._texts:
                self.end_block()
            if is_end_tag:
                while self._open_tags[tag] and self._close() != tag:
                    pass
            elif tag not in _VOID_TAGS and not _SELF_CLOSING.search(attributes[-2:]):
                self._start(tag, attributes)

    def end_block(self) -> None:
        if block := " ".join("".join(self._texts).split()):
            self.page.blocks.append(block)
            path = self._path(self._wrapper) if self._wrapper else self._open[-1][1]
            self.page.paths.append(path)
            self.page.link_chars.append(self._link_chars)
            self._in_link = False
        self._texts, self._link_chars = [], 0
        self._wrapper, self._wrapper_depth = None, 0

    def _wrap(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if (
            self._wrapper is None
            and not is_end_tag
            and (tokens := _extract_attribute_tokens(tag, attributes))
        ):
            self._wrapper, self._wrapper_depth = (tag, *tokens), 1
        elif self._wrapper_depth and tag == self._wrapper[0]:
            self._wrapper_depth += -1 if is_end_tag else 1

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] in ("p", "head", *_IMPLIED_END_TAGS.get(tag, ())):
            self._close()
        self._open.append(
            (tag, self._path((tag, *_extract_attribute_tokens(tag, attributes))))
        )
        self._open_tags[tag] += 1

    def _path(self, features: tuple[str, ...]) -> int:
        """Get or create the path ID for a child of the current element with these ``features``."""
        parent = self._open[-1][1]
        path = self._known_paths.setdefault((parent, features), len(self.page.parents))
        if path == len(self.page.parents):
            self.page.parents.append(parent)
            self.page.features.append(features)
        return path

    def _close(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag


def _extract_attribute_tokens(tag: str, attributes: str) -> list[str]:
    """Extract dot-prefixed feature tokens from an element's attributes.

    Attributes of ``html`` and ``body`` are ignored because they do not distinguish between blocks.
    Heading IDs are ignored because they repeat the heading text.
    """
    tokens = []
    ignored_key = "id" if tag in _HEADING_TAGS else None
    for key, value in (
        _ATTRIBUTE.findall(attributes) if tag not in ("html", "body") else ()
    ):
        if key.lower() in _NAME_ATTRIBUTES and key.lower() != ignored_key:
            for word in map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", value))):
                tokens += [f".{stem}" for stem in _STEM.findall(word) or [word]]
        elif key.lower() == "hidden" or "display:none" in value.replace(" ", ""):
            tokens.append(".hidden")
    return tokens
