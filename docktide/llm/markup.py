"""Lenient HTML tokenizer that tolerates unclosed, misnested and truncated markup."""

import re
from collections.abc import Iterator
from html import unescape

# (raw text preceding the tag, lowercase tag name, whether it is an end tag, raw attributes)
Token = tuple[str, str, bool, str]

# Matches a comment, a declaration, or a tag with its attributes. Any of these may be truncated at the end of input.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_TERMINATED_CHARREF_PATTERN = re.compile(r"&#?\w{1,32};")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{32,};?")

# Raw text elements: their content is not parsed as markup and is never rendered as part of an article.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "noscript", "iframe")
}


def tokenize_html(html: str) -> Iterator[Token]:
    """Yield one token per tag. Comments, scripts, styles and the end of input yield tokens with an empty tag name."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_END_PATTERNS:
            if not closing_slash and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            tag = ""
        yield text, tag, bool(closing_slash), attributes
    yield html[position:], "", False, ""


def parse_attributes(attributes: str) -> dict[str, str]:
    """Map each attribute name to its first value.

    Only character references terminated by ``;`` are decoded, so ``&copy=1`` in a URL is preserved.
    """
    return {
        name.lower(): _TERMINATED_CHARREF_PATTERN.sub(
            lambda match: unescape(match[0]), "".join(value)
        )
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    }


def unescape_text(raw_text: str) -> str:
    """Decode character references, replacing numeric references that are too long to convert with U+FFFD."""
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", raw_text))
        if "&" in raw_text
        else raw_text
    )
