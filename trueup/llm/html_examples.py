"""Generate training examples for the block labeller without manual annotation.

Pages that mark up their article are labelled from that markup. However, they cover few layouts,
and none with an unmarked article, so their text is also inserted into random synthetic layouts
where the labels are known. When the article is marked, boilerplate sections often omit semantic
tags and class names, so that only page context distinguishes them from an unmarked article.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from trueup.llm.html_blocks import LEAD, Page, parse

Example = tuple[Page, list[bool]]

# Maps each boilerplate section type to its semantic tags, the class names commonly used on
# generic containers, and a typical phrase.
_BOILERPLATE_SECTIONS = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu main-menu breadcrumb pagination",
        "Home",
    ),
    "header": ("header", "header site-header masthead banner topbar logo", "Sign in"),
    "footer": (
        "footer",
        "footer site-footer contentinfo copyright legal",
        "All rights reserved",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside complementary widget related recommended trending",
        "More",
    ),
    "notice": (
        "dialog",
        "notice notification cookie consent gdpr alert dialog popup modal hidden",
        "We use cookies",
    ),
    "advert": ("", "ad ads advert sponsor promo share social", "Sponsored"),
    "form": (
        "form",
        "newsletter subscribe signup search login",
        "Subscribe to our newsletter",
    ),
    "comments": (
        "",
        "comment comment-list reply replies responses discussion disqus",
        "Replies",
    ),
}
_PROSE_PATHS = (*["p"] * 12, "div", "blockquote", "blockquote p", "section p", "")
_SHORT_PATHS = (
    "h2",
    "h3",
    "h4",
    "pre",
    "figure figcaption",
    "ul li",
    "ol li",
    "dl dt",
    "dl dd",
)
_CELL_PATHS = ("table tr td", "table tbody tr td", "table thead tr th")
_COMMENT_PATHS = ("p", "div", "div p", "ul li", "section p", "")
_CONTAINER_PATHS = (*["div"] * 4, "section", "ul", "ol li", "table tr td")
_ARTICLE_TAGS = ("article", "main")
_ARTICLE_NAMES = (
    """article article-body content entry entry-content main main-content post
    post-body story text""".split()
)
_NEUTRAL_NAMES = (
    "block body box col container content inner layout page row wrap wrapper".split()
)

_BOILERPLATE = {"button", "label", "select"} | {
    feature
    for tags, names, _ in _BOILERPLATE_SECTIONS.values()
    for feature in (*tags.split(), *(f".{name}" for name in names.split()))
}
_HEADERS = {"header", ".header"}

# Paragraphs added to a few articles and threads so the network learns to retain long-range state.
_LONG_RUN = 50

# Sentinel prefixed to article blocks and stripped once the generated page has been parsed.
_MARK = "\ue000"


def self_labelled(page: Page) -> Example | None:
    """Return the page with labels derived from its markup, or None if no article is marked."""
    in_article, is_boilerplate = [False], [False]
    markers = (
        {LEAD}
        if any(LEAD in features for features in page.features)
        else {*_ARTICLE_TAGS}
    )
    for parent, features in zip(page.parents[1:], page.features[1:], strict=True):
        matches = _BOILERPLATE.intersection(features) - (
            _HEADERS if in_article[parent] else set()
        )
        in_article.append(in_article[parent] or not markers.isdisjoint(features))
        is_boilerplate.append(is_boilerplate[parent] or bool(matches))
    labels = [in_article[path] and not is_boilerplate[path] for path in page.paths]
    return (page, labels) if any(labels) else None


class LayoutGenerator:
    """Generate synthetic labelled pages from ``texts``.

    Any text can appear in any section, so only its position predicts its label.
    """

    def __init__(self, texts: Sequence[str], seed: int = 0):
        self._texts = texts or ["Some words stand in for a text where no page has any."]
        self._random = Random(seed)

    def example(self) -> Example:
        tag = self._pick(*_ARTICLE_TAGS) * self._chance(0.6)
        css_class = self._pick(*_ARTICLE_NAMES) * self._chance(0.5)
        heading = self._pick("h1", "h1", "h1", "h2", "")
        unnamed_prob = self._pick(0, 0.3, 1) if tag else 0
        before = self._parts(
            "header menu menu notice advert sidebar form", 4, unnamed_prob
        )
        after = self._parts(
            "comments comments sidebar advert form notice menu", 3, unnamed_prob
        )
        article = self._article(tag, css_class, heading)
        if (tag, heading) == ("article", "h1") and self._chance(0.3):
            article += self._teasers()
        if tag and self._chance(0.3):
            siblings = self._parts(
                "comments sidebar", 2, unnamed_prob * (tag == "article")
            )
            article = self._in("main", article + siblings)
        middle = self._wrapped(article + after)
        html = self._wrapped(before + middle + self._parts("footer", 1, unnamed_prob))
        page = parse(f"<html><body>{html}" if self._chance(0.85) else html)
        labels = [_MARK in block for block in page.blocks]
        page.blocks = [block.replace(_MARK, "") for block in page.blocks]
        return page, labels

    def _article(self, tag: str, css_class: str, heading: str) -> str:
        prefix = ""
        title = self._in(heading, self._content(10)) if heading else ""
        if heading == "h1" and self._chance(0.15):
            prefix, title = title, ""
        elif tag and self._chance(0.25):
            title = self._in(
                "header", title, self._pick("", "", "entry-header", "post-header")
            )
        body = ""
        for _ in range(self._pick(1, 1, 2, 3, 5, 8, 20)):
            body += self._passage()
            if self._chance(0.2):
                body += self._parts("advert advert sidebar form notice menu", 1)
        if self._chance(0.02 if tag else 0.06):
            body += "".join(self._in("p", self._content(60)) for _ in range(_LONG_RUN))
        if self._chance(0.25):
            body = self._in(
                self._pick("div", "section"), body, self._pick("", *_ARTICLE_NAMES)
            )
        html = (
            title + body + self._parts("footer comments advert", 2 * self._chance(0.4))
        )
        container = tag or self._pick(
            "div", "div", "section", "table tr td", "div" if css_class else ""
        )
        return prefix + self._in(container, html, css_class)

    def _teasers(self) -> str:
        html = ""
        for _ in range(self._random.randint(1, 3)):
            title = self._in(self._pick("h2", "h3"), f"<a href=#>{self._words(8)}</a>")
            html += self._in(
                "article", title * self._chance(0.7) + self._in("p", self._words(60))
            )
        return self._in(self._pick("div", "section"), html)

    def _passage(self) -> str:
        if self._chance(0.6):
            prose = self._content(self._pick(3, 20, 200, 200, 2000))
            return self._in(self._pick(*_PROSE_PATHS), prose) + "<hr>"
        outer, _, inner = self._pick(*_SHORT_PATHS, *_CELL_PATHS).rpartition(" ")
        items = range(self._random.randint(1, 4) if outer else 1)
        return self._in(
            outer, "".join(self._in(inner, self._content(12)) for _ in items)
        )

    def _parts(self, kinds: str, max_sections: int, unnamed_prob: float = 0) -> str:
        sampled_kinds = self._random.choices(
            kinds.split(), k=self._random.randint(0, max_sections)
        )
        return "".join(
            self._part(kind, not self._chance(unnamed_prob)) for kind in sampled_kinds
        )

    def _part(self, kind: str, is_named: bool) -> str:
        """Generate a boilerplate section, allowing article-like markup only if ``is_named``."""
        if kind in ("menu", "footer", "sidebar") and self._chance(0.15):
            return self._in("div", self._links())
        tags, css_classes, phrase = _BOILERPLATE_SECTIONS[kind]
        html = ""
        css_class = self._pick(*css_classes.split())
        if self._chance(0.35):
            heading = self._pick("h1" if is_named else "h4", "h2", "h3", "p")
            html += self._in(heading, self._pick(phrase, self._words(5)))
        if kind != "menu" and self._chance(0.8):
            for _ in range(self._random.randint(1, 8 if kind == "comments" else 2)):
                path = self._pick(*_COMMENT_PATHS, "article p" if is_named else "p")
                misleading_class = self._pick(*_ARTICLE_NAMES) * self._chance(
                    0.2 * is_named
                )
                html += self._in(
                    path, self._words(self._pick(8, 60, 200)) + " ", misleading_class
                )
        if kind == "comments" and not is_named and self._chance(0.08):
            path = self._pick("p", "div p")
            html += "".join(self._in(path, self._words(60)) for _ in range(_LONG_RUN))
        if kind == "menu" or self._chance(0.3):
            html += self._links()
        if kind in ("form", "notice"):
            html += self._in(
                self._pick("button", "label", "select option"), self._words(3)
            )
        if not is_named:
            css_class = self._pick(*_NEUTRAL_NAMES) * self._chance(0.3)
        elif tags and self._chance(0.55):
            return self._in(
                self._pick(*tags.split()), html, css_class * self._chance(0.2)
            )
        return self._in(self._pick(*_CONTAINER_PATHS), html, css_class)

    def _links(self) -> str:
        max_words = self._pick(1, 2, 8)
        links = [
            f"<a href=#>{self._words(max_words)}</a>"
            for _ in range(self._random.randint(2, 6))
        ]
        if self._chance(0.6):
            return self._in("ul li", "<li>".join(links))
        return self._in(self._pick("p", "", ""), " ".join(links))

    def _wrapped(self, html: str) -> str:
        return self._in(
            "div" * self._chance(0.25), html, self._pick("", *_NEUTRAL_NAMES)
        )

    def _content(self, max_words: int) -> str:
        link = f" <a href=#>{self._words(3)}</a> {self._words(8)}" * self._chance(0.1)
        return _MARK + self._words(max_words) + link

    def _words(self, max_words: int) -> str:
        count = self._random.randint(1, max_words)
        words = self._random.choice(self._texts).split(" ", count)[:count]
        return escape(" ".join(words).replace(_MARK, "?"))

    def _pick(self, *choices: str | float) -> str | float:
        return self._random.choice(choices)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _in(path: str, html: str, css_class: str = "") -> str:
        """Wrap ``html`` in the tags of ``path``, setting ``css_class`` on the innermost one."""
        for tag in reversed(path.split()):
            html = f'<{tag} class="{css_class}">{html}</{tag}>'
            css_class = ""
        return html
