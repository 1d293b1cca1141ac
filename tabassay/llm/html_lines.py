"""Extract lines of text from HTML, inserting blank lines at layout boundaries."""

import re
from collections import Counter
from typing import NamedTuple

from tabassay.llm.html_tags import EndTag, StartTag, tokenize_html

# Elements whose content is never rendered as text, and elements that contain site boilerplate.
NON_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "template",
    "noscript",
    "iframe",
    "object",
    "svg",
    "canvas",
    "audio",
    "video",
}
BOILERPLATE_TAGS = {
    "nav",
    "menu",
    "footer",
    "aside",
    "dialog",
    "button",
    "select",
    "textarea",
    "label",
}
# Class, id or role tokens that mark any element as an ad, and those that mark a block element as boilerplate.
AD_NAME_PATTERN = re.compile(r"ads?|adsense|adsbygoogle|advert\w*|sponsor\w*")
BOILERPLATE_NAME_PATTERN = re.compile(
    AD_NAME_PATTERN.pattern
    + r"|promo\w*|banner|cookies?|consent|gdpr|notice|alert|newsletter|subscribe|signup|popup"
    r"|modal|dialog|share|sharing|social|related|sidebar|widget|complementary|menu|menubar|nav|navbar|navigation"
    r"|breadcrumbs?|pagination|footer|contentinfo|masthead|comments?|disqus|reply|replies"
)
# Tokens indicating that a name describes the surrounding layout, as in "has-sidebar" or "menu-open".
LAYOUT_KEYWORDS = {"has", "with", "without", "no", "layout", "open", "closed"}
# Tokens indicating that a name describes an article's topic, as in "tag-social".
TOPIC_KEYWORDS = {"tag", "category", "topic"}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

CONTENT_TAGS = {"article", "main"}
CONTAINER_TAGS = CONTENT_TAGS | {"div", "td", "center"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | {
        "p",
        "section",
        "header",
        "footer",
        "nav",
        "aside",
        "form",
        "menu",
        "dialog",
        "blockquote",
        "pre",
        "address",
        "figure",
        "figcaption",
        "details",
        "summary",
        "fieldset",
        "hgroup",
        "ul",
        "ol",
        "li",
        "dl",
        "dt",
        "dd",
        "table",
        "caption",
        "tr",
        "th",
        "hr",
    }
)
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
# Elements that are implicitly closed by the next start tag with the same name.
IMPLICITLY_CLOSED_TAGS = {"li", "dt", "dd", "tr", "td", "th"}


class Line(NamedTuple):
    """A line of extracted text.

    `link_chars` counts the characters inside links. `depth` is 2 inside an article, 1 elsewhere inside `main`, else 0.
    """

    text: str
    link_chars: int = 0
    depth: int = 0


def extract_lines(html: str, gap: int) -> list[Line]:
    """Return one line per text block, with character references decoded and whitespace collapsed.

    A removed boilerplate block is replaced by one blank line. Articles and multi-line containers get `gap` blank lines
    before and after them. No blank lines are inserted inside an article.
    """
    extractor = _LineExtractor(gap)
    for token in tokenize_html(html):
        match token:
            case StartTag(name, attributes):
                extractor.start(name, attributes)
            case EndTag(name):
                extractor.end(name)
            case text:
                extractor.add_text(text)
    extractor.finish()
    lines = []
    for index, line in enumerate(extractor.lines):
        lines += [Line("")] * min(extractor.blanks[index], gap) + [line]
    return lines


class _Element(NamedTuple):
    """An open element and its inherited state. `block` is the innermost block element enclosing its text.

    An article is never `in_header` or `in_form`, since some sites wrap the whole page in a header or form.
    """

    tag: str = ""
    block: str = ""
    first_line: int = 0
    depth: int = 0
    in_link: bool = False
    in_header: bool = False
    in_form: bool = False
    removed: bool = False


class _LineExtractor:
    def __init__(self, gap: int):
        self.lines: list[Line] = []
        self.blanks: Counter[int] = Counter()
        self._gap = gap
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_line()
        parent_block = self._open[-1].block
        if (parent_block == "p" and tag in BLOCK_TAGS) or (
            parent_block == tag and tag in IMPLICITLY_CLOSED_TAGS
        ):
            self._close(parent_block)
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        name_tokens = _get_name_tokens(tag, attributes) if attributes else set()
        removed = tag != "main" and (
            parent.removed or _should_remove(tag, attributes, name_tokens)
        )
        if (
            (removed or tag == "form")
            and tag in BLOCK_TAGS
            and not (parent.removed or parent.in_form or parent.depth)
        ):
            self.blanks[len(self.lines)] += 1
        self._open_tags[tag] += 1
        self._open.append(
            _Element(
                tag,
                tag if tag in BLOCK_TAGS else parent.block,
                len(self.lines),
                depth=max(
                    parent.depth,
                    (
                        2
                        if tag == "article"
                        else int("main" in (tag, attributes.get("role")))
                    ),
                ),
                in_link=tag == "a" or (parent.in_link and tag not in CONTENT_TAGS),
                in_header=tag not in CONTENT_TAGS
                and (parent.in_header or "header" in {tag, *name_tokens}),
                in_form=tag == "form" or (parent.in_form and tag not in CONTENT_TAGS),
                removed=removed,
            )
        )

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        is_headline = element.depth and element.block in HEADING_TAGS
        if not (element.removed or element.in_form) and (
            is_headline or not element.in_header
        ):
            self._parts.append(text)
            self._link_chars += len(text.strip()) * element.in_link

    def finish(self) -> None:
        self._end_line()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            n_lines = len(self.lines) - element.first_line
            parent_depth = self._open[-1].depth
            if n_lines and (
                element.depth > parent_depth
                or (element.tag in CONTAINER_TAGS and n_lines > 1 and parent_depth < 2)
            ):
                self.blanks.update(
                    {element.first_line: self._gap, len(self.lines): self._gap}
                )
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(Line(text, self._link_chars, self._open[-1].depth))
        self._parts, self._link_chars = [], 0


def _get_name_tokens(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the tokens in an element's classes, id and role that indicate its purpose.

    Headings, `html` and `body` are skipped because their names describe their content. Inline elements keep only ad
    tokens, because a span named "comment" is typically syntax-highlighted code.
    """
    if tag in HEADING_TAGS or tag in ("html", "body"):
        return set()
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    token_sets = (
        {token.lower() for token in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names
    )
    qualifiers = (
        LAYOUT_KEYWORDS | TOPIC_KEYWORDS if tag in CONTENT_TAGS else LAYOUT_KEYWORDS
    )
    name_tokens = {
        token for tokens in token_sets if not tokens & qualifiers for token in tokens
    }
    return (
        name_tokens
        if tag in BLOCK_TAGS
        else set(filter(AD_NAME_PATTERN.fullmatch, name_tokens))
    )


def _should_remove(tag: str, attributes: dict[str, str], name_tokens: set[str]) -> bool:
    return (
        tag in NON_TEXT_TAGS
        or tag in BOILERPLATE_TAGS
        or any(map(BOILERPLATE_NAME_PATTERN.fullmatch, name_tokens))
        or "hidden" in attributes
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
