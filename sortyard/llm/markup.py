"""Extract the visible text, title, meta tags and links of an HTML page in one linear pass.

Crawled pages are often malformed, so nothing here depends on tags being closed or properly nested.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML elements that begin a new line when rendered.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)
# HTML elements that link to another resource, mapped to the attribute that holds the URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "iframe": "src",
    "img": "src",
    "link": "href",
}

# Unclosed markup matches through to the end of the page, so nothing is scanned twice.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|template|title)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}>?(.*?)(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
# No code point needs this many digits, and Python rejects integers with thousands of digits.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{16,};?")
_INCOMPLETE_MARKUP_PATTERN = re.compile(r"(?:<|&[#\w]*+)\Z", re.ASCII)


class Page(NamedTuple):
    """A page's visible text and metadata. ``links`` holds (tag name, raw URL) pairs."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[tuple[str, str]]


def parse_page(html: str) -> Page:
    """Parse an HTML page. The text has one line per block, without scripts, styles or comments."""
    leading_text, *parts = _MARKUP_PATTERN.split(
        _OVERLONG_REFERENCE_PATTERN.sub("�", html)
    )
    lines = [[leading_text]]
    title = None
    metas = []
    links = []
    for hidden_tag, content, tag, attributes, text in zip(*[iter(parts)] * 5):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in _BLOCK_TAGS:
                lines.append([])
            elif tag == "meta":
                metas.append(_parse_attributes(attributes))
            elif tag in _LINK_ATTRIBUTES and (
                url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
            ):
                links.append((tag, url))
        elif hidden_tag and title is None and hidden_tag.lower() == "title":
            title = _normalize_text(content)
        if text:
            lines[-1].append(text)
    visible_lines = (_normalize_text("".join(line)) for line in lines if line)
    return Page("\n".join(filter(None, visible_lines)), title, metas, links)


def parse_page_segments(segments: Iterator[str]) -> Iterator[Page]:
    """Parse a page incrementally. The yielded texts concatenate to the text of the full page."""
    buffer, prefix = next(segments, None), ""
    if buffer is None:
        return
    for segment in segments:
        # A "|" sentinel replaces the text across a split, preserving any space or line break there.
        split_index = _find_safe_split_point(buffer)
        page = parse_page(f"{prefix}{buffer[:split_index]}|")
        text = page.text[bool(prefix) : -1]
        stripped = text.rstrip()
        if prefix or stripped:
            prefix = "|" + text[len(stripped) :].replace("\n", "<p>")
        yield page._replace(text=stripped)
        buffer = buffer[split_index:] + segment
    page = parse_page(prefix + buffer)
    yield page._replace(text=page.text[bool(prefix) :])


def _find_safe_split_point(html: str) -> int:
    """Return the start of any possibly truncated markup or character reference, else ``len(html)``."""
    end = 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if (end := markup.end()) == len(html):
            return markup.start()
    incomplete = _INCOMPLETE_MARKUP_PATTERN.search(html, end)
    return incomplete.start() if incomplete else len(html)


def _normalize_text(text: str) -> str:
    return " ".join(unescape(text).split())


def _parse_attributes(source: str) -> dict[str, str]:
    attributes = {}
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(source):
        attributes.setdefault(name.lower(), unescape("".join(value_groups)))
    return attributes
