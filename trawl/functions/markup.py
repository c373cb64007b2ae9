"""HTML scanning for links and visible text, one document at a time.

The scanner is the standard library's error-tolerant ``html.parser`` with the
tokenizer rules of the HTML Standard that matter for crawling layered on top:
tag and attribute names are case-insensitive, character references in
attribute values are decoded, and the contents of raw-text and RCDATA elements
(``script``, ``style``, ``title``, ``textarea``, ...) and comments never form
elements, so an anchor inside a script or a comment is not a link.

``trawl.functions.html`` wraps these helpers as Arrow-batched Spark functions.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5
from html.parser import HTMLParser, attrfind_tolerant

# Elements whose content is text to the tokenizer, not markup: the raw-text
# elements, the RCDATA elements (title, textarea) and noscript (scripting on).
RAW_TEXT_ELEMENTS = ("script", "style", "xmp", "iframe", "noembed", "noframes",
                     "noscript", "title", "textarea")
RCDATA_ELEMENTS = ("title", "textarea")

# Start tags that the tree builder keeps in the head; any other start tag, or
# non-blank text, before the body opens the body.
HEAD_ELEMENTS = frozenset(("base", "basefont", "bgsound", "link", "meta", "title",
                           "noscript", "noframes", "style", "script", "template",
                           "head", "html"))

# Elements whose text is never visible page text.
HIDDEN_ELEMENTS = frozenset(("script", "style", "template"))

# A whole comment: the empty forms end at once, others at ``-->`` or ``--!>``.
_COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)
_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z][a-zA-Z0-9]*)(;?)(=?))")

_SPACE_RUN = re.compile(r"[\s ]+")


def collapse_space(text: str) -> str:
    """Turn every run of white space into one space and trim the ends."""
    return _SPACE_RUN.sub(" ", text).strip()


def _attribute_reference(match: re.Match) -> str:
    """Decode one reference; a name without ``;`` before ``=`` or more letters stays as written."""
    name, end, equals = match.groups()
    if name is None or (end and f"{name};" in html5) or (name in html5 and not end and not equals):
        return unescape(match[0])
    return match[0]


def _href(tag: str) -> str:
    """The decoded ``href`` of a start tag as written in the page."""
    at = re.match(r"<[^\s/>]+[\s/]*", tag).end()
    while (found := attrfind_tolerant.match(tag, at)) and found.end() > at:
        name, rest, value = found.group(1, 2, 3)
        if name.lower() == "href":
            value = value if rest and value else ""
            if value[:1] == value[-1:] and value[:1] in ("'", '"'):
                value = value[1:-1]
            return _REFERENCE.sub(_attribute_reference, value)
        at = found.end()
    return ""


class _Scanner(HTMLParser):
    CDATA_CONTENT_ELEMENTS = RAW_TEXT_ELEMENTS

    def __init__(self, want_links: bool, want_text: bool):
        super().__init__(convert_charrefs=True)
        self.want_links = want_links
        self.want_text = want_text
        self.hrefs: list[str] = []
        self.title: str | None = None
        self.chunks: list[str] = []
        self._in_body = False
        self._hidden = 0
        self._open_raw: str | None = None
        self._title_parts: list[str] | None = None
        self._closing = False

    def handle_starttag(self, tag, attrs):
        if tag == "a" and self.want_links:
            for name, value in attrs:
                if name == "href":
                    written = self.get_starttag_text() or ""
                    self.hrefs.append(_href(written) if "&" in written else value or "")
                    break
        if not self.want_text:
            return
        if not self._in_body and tag not in HEAD_ELEMENTS:
            self._in_body = True
        if tag == "body":
            self._in_body = True
        if tag in HIDDEN_ELEMENTS:
            self._hidden += 1
        if tag in RAW_TEXT_ELEMENTS:
            self._open_raw = tag
            if tag == "title" and self.title is None and self._title_parts is None:
                self._title_parts = []
        self.chunks.append(" ")

    def handle_startendtag(self, tag, attrs):
        # HTML knows no self-closed script or title: the slash is ignored.
        self.handle_starttag(tag, attrs)
        if tag in RAW_TEXT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        if not self.want_text:
            return
        if tag in HIDDEN_ELEMENTS and self._hidden > 0:
            self._hidden -= 1
        if tag == "title" and self._title_parts is not None:
            self.title = collapse_space("".join(self._title_parts))
            self._title_parts = None
        self._open_raw = None
        self.chunks.append(" ")

    def handle_data(self, data):
        if not self.want_text:
            return
        raw = self._open_raw
        if raw in RCDATA_ELEMENTS:
            data = unescape(data)
        if self._title_parts is not None and raw == "title":
            self._title_parts.append(data)
        if not self._in_body:
            if raw is None and data.strip(" \t\n\f\r"):
                self._in_body = True
            else:
                return
        if self._hidden == 0:
            self.chunks.append(data)

    def parse_comment(self, i, report=True):
        comment = _COMMENT.match(self.rawdata, i)
        if comment:
            return comment.end()
        # An unclosed comment runs to the end of the document.
        return len(self.rawdata) if self._closing else -1

    def close(self):
        self._closing = True
        super().close()
        if self._title_parts is not None:
            self.title = collapse_space("".join(self._title_parts))
            self._title_parts = None


def anchor_hrefs(html: str | None) -> list[str] | None:
    """The href values of the document's ``a`` elements, in document order."""
    if html is None:
        return None
    scanner = _Scanner(want_links=True, want_text=False)
    scanner.feed(html)
    scanner.close()
    return scanner.hrefs


def title_and_text(html: str | None) -> tuple[str | None, str | None]:
    """The first title and the visible body text of a document."""
    if html is None:
        return None, None
    scanner = _Scanner(want_links=False, want_text=True)
    scanner.feed(html)
    scanner.close()
    return scanner.title, collapse_space("".join(scanner.chunks))
