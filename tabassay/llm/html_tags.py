"""Tokenize HTML into tags and text in linear time, even for malformed input.

As in browsers, an unclosed comment, tag or script consumes the rest of the page. The standard library's parser
instead emits it as text and rescans for its end from every subsequent angle bracket.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_ATTRIBUTE_VALUE_PATTERN = r""" "[^"]*+"? | '[^']*+'? | [^\s>]*+ """
# Matches a comment, tag or declaration. No alternative can fail once its prefix matches, so input is never rescanned.
_MARKUP_PATTERN = re.compile(
    rf"""
      <!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | < (?P<end>/?) (?P<name>[A-Za-z][^\s/>]*+)
      (?P<attributes> (?: [^>=/]++ | /(?!>) | =\s*+ (?:{_ATTRIBUTE_VALUE_PATTERN}) )*+ ) (?P<empty>/?) >?
    | <[!?/] [^>]*+ >?
    """,
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    rf"([^\s/=]++) (?: \s*+ = \s*+ ({_ATTRIBUTE_VALUE_PATTERN}) )?", re.VERBOSE
)
# Inside raw text elements, only the matching end tag is treated as markup.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]", re.IGNORECASE) for name in ("script", "style")
}
# Truncate decimal references to eight digits. That already exceeds the Unicode range, and Python raises an error when
# converting thousands of digits to an int.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class StartTag(NamedTuple):
    name: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    name: str


def tokenize_html(html: str) -> Iterator[StartTag | EndTag | str]:
    """Yield tags with lowercased names, and the text between them with character references decoded.

    Comments, declarations and the contents of scripts and styles are skipped.
    """
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            yield _decode_entities(html[pos : markup.start()])
        pos = markup.end()
        name = (markup["name"] or "").lower()
        if name and not markup["end"]:
            attribute_pairs = _ATTRIBUTE_PATTERN.findall(markup["attributes"])
            yield StartTag(
                name,
                {key.lower(): value.strip("\"'") for key, value in attribute_pairs},
            )
        if markup["end"] or markup["empty"]:
            yield EndTag(name)
        elif name in _RAW_TEXT_END_PATTERNS:
            end_match = _RAW_TEXT_END_PATTERNS[name].search(html, pos)
            pos = end_match.start() if end_match else len(html)
    if pos < len(html):
        yield _decode_entities(html[pos:])


def _decode_entities(text: str) -> str:
    return (
        unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
