"""WHATWG URL parsing and serialization for one string at a time.

This is the per-row helper behind the URL column functions in
``trawl.functions.urls``.  Spark's own ``parse_url`` does not follow the URL
Standard (it keeps host case and default ports, rejects spaces and does not
percent-encode), so the few rows that a JVM-side fast path cannot prove
canonical are parsed here.

Only what crawling needs is covered: special schemes (http, https, ws, wss,
ftp, file), non-special schemes with an authority or an opaque path
(``mailto:``, ``javascript:``, ``tel:``), relative references against a base,
dot segments, default ports, percent-encoding of paths and queries, IPv4 and
IPv6 hosts.  Internationalized domain names use Python's IDNA 2003 codec,
which agrees with UTS 46 on ordinary names.
"""

from __future__ import annotations

import ipaddress
import re
from dataclasses import dataclass, field

# Special schemes and their default ports (URL Standard, "special scheme").
SPECIAL_PORTS = {"ftp": 21, "file": None, "http": 80, "https": 443, "ws": 80, "wss": 443}

ERROR_PREFIX = "URL parsing error: "

_SCHEME_RE = re.compile(r"^([A-Za-z][A-Za-z0-9+.\-]*):")
_TAB_NEWLINE = str.maketrans("", "", "\t\n\r")

# Percent-encode sets of the URL Standard, as the ASCII code points each adds
# to the C0 control set (controls and everything above U+007E).
_QUERY_EXTRA = ' "#<>'
_SPECIAL_QUERY_EXTRA = _QUERY_EXTRA + "'"
_PATH_EXTRA = _QUERY_EXTRA + "?`{}"
_USERINFO_EXTRA = _PATH_EXTRA + "/:;=@[\\]^|"

# Code points that may not appear in a host (forbidden host code points), and
# the extra ones forbidden in a domain.
_FORBIDDEN_HOST = set("\x00\t\n\r #/:<>?@[\\]^|")
_FORBIDDEN_DOMAIN = _FORBIDDEN_HOST | set(chr(c) for c in range(0x20)) | {"%", "\x7f"}


class URLError(ValueError):
    """Raised when a string is not a valid URL."""


def _encode_set(extra: str) -> frozenset[int]:
    return frozenset(ord(c) for c in extra)


_SETS = {
    "c0": frozenset(),
    "query": _encode_set(_QUERY_EXTRA),
    "special_query": _encode_set(_SPECIAL_QUERY_EXTRA),
    "path": _encode_set(_PATH_EXTRA),
    "userinfo": _encode_set(_USERINFO_EXTRA),
}


def percent_encode(text: str, which: str) -> str:
    """UTF-8 percent-encode the code points of ``text`` that are in a set."""
    extra = _SETS[which]
    out = []
    for ch in text:
        cp = ord(ch)
        if cp < 0x20 or cp > 0x7E or cp in extra:
            out.append("".join("%%%02X" % b for b in ch.encode("utf-8", "surrogatepass")))
        else:
            out.append(ch)
    return "".join(out)


def _percent_decode(text: str) -> bytes:
    data = text.encode("utf-8", "surrogatepass")
    out = bytearray()
    i = 0
    while i < len(data):
        b = data[i]
        if b == 0x25 and i + 2 < len(data) and _is_hex(data[i + 1 : i + 3]):
            out.append(int(data[i + 1 : i + 3], 16))
            i += 3
        else:
            out.append(b)
            i += 1
    return bytes(out)


def _is_hex(two: bytes) -> bool:
    return len(two) == 2 and all(c in b"0123456789abcdefABCDEF" for c in two)


@dataclass
class ParsedURL:
    scheme: str
    username: str = ""
    password: str = ""
    host: str | None = None
    port: int | None = None
    path: list[str] | str = field(default_factory=list)
    query: str | None = None
    fragment: str | None = None

    @property
    def special(self) -> bool:
        return self.scheme in SPECIAL_PORTS

    @property
    def opaque(self) -> bool:
        return isinstance(self.path, str)

    def serialize(self, fragment: bool = False) -> str:
        out = [self.scheme, ":"]
        if self.host is not None:
            out.append("//")
            if self.username or self.password:
                out.append(self.username)
                if self.password:
                    out.append(":" + self.password)
                out.append("@")
            out.append(self.host)
            if self.port is not None:
                out.append(":%d" % self.port)
        if self.opaque:
            out.append(self.path)
        else:
            if self.host is None and len(self.path) > 1 and self.path[0] == "":
                out.append("/.")
            for seg in self.path:
                out.append("/" + seg)
        if self.query is not None:
            out.append("?" + self.query)
        if fragment and self.fragment is not None:
            out.append("#" + self.fragment)
        return "".join(out)

    def copy(self) -> "ParsedURL":
        return ParsedURL(
            self.scheme, self.username, self.password, self.host, self.port,
            self.path if self.opaque else list(self.path), self.query, self.fragment,
        )


# --- hosts -----------------------------------------------------------------

def _parse_ipv4_number(part: str) -> int | None:
    if part == "":
        return None
    base = 10
    if len(part) >= 2 and part[:2] in ("0x", "0X"):
        part, base = part[2:], 16
    elif len(part) >= 2 and part[0] == "0":
        part, base = part[1:], 8
    if part == "":
        return 0
    try:
        return int(part, base)
    except ValueError:
        return None


def _ends_in_number(host: str) -> bool:
    parts = host.split(".")
    if parts[-1] == "":
        if len(parts) == 1:
            return False
        parts = parts[:-1]
    last = parts[-1]
    if last != "" and all(c in "0123456789" for c in last):
        return True
    return _parse_ipv4_number(last) is not None and last[:2] in ("0x", "0X")


def _parse_ipv4(host: str) -> str:
    parts = host.split(".")
    if parts[-1] == "" and len(parts) > 1:
        parts = parts[:-1]
    if len(parts) > 4:
        raise URLError("invalid IPv4 address")
    nums = []
    for p in parts:
        n = _parse_ipv4_number(p)
        if n is None:
            raise URLError("invalid IPv4 address")
        nums.append(n)
    if any(n > 255 for n in nums[:-1]) or nums[-1] >= 256 ** (5 - len(nums)):
        raise URLError("invalid IPv4 address")
    addr = nums[-1]
    for i, n in enumerate(nums[:-1]):
        addr += n * 256 ** (3 - i)
    return ".".join(str((addr >> s) & 255) for s in (24, 16, 8, 0))


def _parse_host(text: str, special: bool) -> str:
    if text.startswith("["):
        if not text.endswith("]"):
            raise URLError("invalid IPv6 address")
        try:
            return "[" + ipaddress.IPv6Address(text[1:-1]).compressed + "]"
        except ValueError as exc:
            raise URLError("invalid IPv6 address") from exc
    if not special:
        if any(c in _FORBIDDEN_HOST for c in text):
            raise URLError("invalid domain character")
        return percent_encode(text, "c0")
    try:
        domain = _percent_decode(text).decode("utf-8")
    except UnicodeDecodeError as exc:
        raise URLError("invalid international domain name") from exc
    ascii_domain = _domain_to_ascii(domain)
    if ascii_domain == "" or any(c in _FORBIDDEN_DOMAIN for c in ascii_domain):
        raise URLError("empty host" if ascii_domain == "" else "invalid domain character")
    if _ends_in_number(ascii_domain):
        return _parse_ipv4(ascii_domain)
    return ascii_domain


def _domain_to_ascii(domain: str) -> str:
    if domain.isascii():
        lowered = domain.lower()
        for label in lowered.split("."):
            if label.startswith("xn--"):
                try:
                    label[4:].encode("ascii").decode("punycode")
                except (UnicodeError, ValueError) as exc:
                    raise URLError("invalid international domain name") from exc
        return lowered
    labels = []
    for label in domain.replace("。", ".").replace("．", ".").replace("｡", ".").split("."):
        if label.isascii():
            labels.append(label.lower())
            continue
        try:
            labels.append(label.encode("idna").decode("ascii").lower())
        except UnicodeError as exc:
            raise URLError("invalid international domain name") from exc
    return ".".join(labels)


# --- paths -----------------------------------------------------------------

_SINGLE_DOT = {".", "%2e", "%2E"}
_DOUBLE_DOT = {"..", ".%2e", ".%2E", "%2e.", "%2E.", "%2e%2e", "%2E%2E", "%2e%2E", "%2E%2e"}


def _is_windows_drive(seg: str, normalized: bool = False) -> bool:
    return len(seg) == 2 and seg[0].isascii() and seg[0].isalpha() and (
        seg[1] == ":" or (not normalized and seg[1] == "|"))


def _append_path(url: ParsedURL, text: str) -> None:
    """Run the path state over ``text`` (no leading slash), adding to url.path."""
    if url.special:
        text = text.replace("\\", "/")
    buffers = text.split("/")
    for i, buf in enumerate(buffers):
        last = i == len(buffers) - 1
        if buf in _DOUBLE_DOT:
            if url.path and not (url.scheme == "file" and len(url.path) == 1
                                 and _is_windows_drive(url.path[0], True)):
                url.path.pop()
            if last:
                url.path.append("")
        elif buf in _SINGLE_DOT:
            if last:
                url.path.append("")
        else:
            if url.scheme == "file" and not url.path and _is_windows_drive(buf):
                buf = buf[0] + ":"
            url.path.append(percent_encode(buf, "path"))


def _split_rest(rest: str) -> tuple[str, str | None, str | None]:
    """Split the text after the authority into path, query and fragment."""
    fragment = None
    hash_at = rest.find("#")
    if hash_at >= 0:
        rest, fragment = rest[:hash_at], rest[hash_at + 1 :]
    query = None
    q_at = rest.find("?")
    if q_at >= 0:
        rest, query = rest[:q_at], rest[q_at + 1 :]
    return rest, query, fragment


def _finish(url: ParsedURL, path_text: str, query: str | None,
            fragment: str | None) -> ParsedURL:
    if url.special or url.host is not None:
        if url.special and path_text[:1] in ("/", "\\"):
            path_text = path_text[1:]
        elif path_text[:1] == "/":
            path_text = path_text[1:]
        elif not url.special and path_text == "":
            path_text = None
        if path_text is not None:
            _append_path(url, path_text)
    if query is not None:
        url.query = percent_encode(query, "special_query" if url.special else "query")
    if fragment is not None:
        url.fragment = fragment
    return url


def _parse_authority(url: ParsedURL, rest: str) -> str:
    """Parse userinfo, host and port from the start of ``rest``; return the remainder."""
    stops = "/?#\\" if url.special else "/?#"
    end = len(rest)
    for i, ch in enumerate(rest):
        if ch in stops:
            end = i
            break
    authority, remainder = rest[:end], rest[end:]
    at = authority.rfind("@")
    if at >= 0:
        userinfo, authority = authority[:at], authority[at + 1 :]
        user, _, password = userinfo.partition(":")
        url.username = percent_encode(user, "userinfo")
        url.password = percent_encode(password, "userinfo")
    host_text, port_text = authority, None
    if not host_text.startswith("[") or "]" in host_text:
        bracket_end = host_text.rfind("]")
        colon = host_text.find(":", bracket_end + 1 if bracket_end >= 0 else 0)
        if colon >= 0:
            host_text, port_text = host_text[:colon], host_text[colon + 1 :]
    if host_text == "":
        if url.special and url.scheme != "file":
            raise URLError("empty host")
        if at >= 0 or port_text:
            raise URLError("empty host")
        url.host = ""
    else:
        url.host = _parse_host(host_text, url.special)
    if port_text:
        if not port_text.isdigit() or not port_text.isascii():
            raise URLError("invalid port number")
        port = int(port_text)
        if port > 65535:
            raise URLError("invalid port number")
        url.port = None if SPECIAL_PORTS.get(url.scheme) == port else port
    if url.scheme == "file" and url.host == "localhost":
        url.host = ""
    return remainder


def parse(text: str, base: ParsedURL | None = None) -> ParsedURL:
    """Parse ``text`` by the URL Standard, against ``base`` when given."""
    text = text.strip("".join(chr(c) for c in range(0x21))).translate(_TAB_NEWLINE)
    m = _SCHEME_RE.match(text)
    if m:
        scheme = m.group(1).lower()
        rest = text[m.end():]
        url = ParsedURL(scheme)
        if url.special:
            if scheme == "file":
                return _parse_file(rest, base)
            if base is not None and base.scheme == scheme and not rest.startswith("//"):
                return _resolve(rest, base)
            rest = rest.lstrip("/\\")
            remainder = _parse_authority(url, rest)
            path_text, query, fragment = _split_rest(remainder)
            return _finish(url, path_text, query, fragment)
        if rest.startswith("//"):
            remainder = _parse_authority(url, rest[2:])
            path_text, query, fragment = _split_rest(remainder)
            return _finish(url, path_text, query, fragment)
        if rest.startswith("/"):
            path_text, query, fragment = _split_rest(rest)
            url.path = []
            _append_path(url, path_text[1:])
            return _set_qf(url, query, fragment)
        path_text, query, fragment = _split_rest(rest)
        url.path = percent_encode(path_text, "c0")
        return _set_qf(url, query, fragment)
    if base is None:
        raise URLError("relative URL without a base")
    if base.opaque:
        if text.startswith("#"):
            out = base.copy()
            out.fragment = text[1:]
            return out
        raise URLError("relative URL with a cannot-be-a-base base")
    if base.scheme == "file":
        return _parse_file(text, base)
    return _resolve(text, base)


def _set_qf(url: ParsedURL, query: str | None, fragment: str | None) -> ParsedURL:
    if query is not None:
        url.query = percent_encode(query, "special_query" if url.special else "query")
    url.fragment = fragment
    return url


def _resolve(text: str, base: ParsedURL) -> ParsedURL:
    """The relative state: resolve a scheme-less reference against ``base``."""
    url = ParsedURL(base.scheme)
    slashes = ("/", "\\") if url.special else ("/",)
    if text[:1] in slashes:
        if text[1:2] in slashes:
            rest = text[2:]
            if url.special:
                rest = rest.lstrip("/\\")
            remainder = _parse_authority(url, rest)
            path_text, query, fragment = _split_rest(remainder)
            return _finish(url, path_text, query, fragment)
        url.username, url.password = base.username, base.password
        url.host, url.port = base.host, base.port
        path_text, query, fragment = _split_rest(text)
        url.path = []
        _append_path(url, path_text[1:])
        return _set_qf(url, query, fragment)
    url.username, url.password = base.username, base.password
    url.host, url.port = base.host, base.port
    url.path = list(base.path)
    path_text, query, fragment = _split_rest(text)
    if path_text == "":
        if query is None:
            url.query = base.query
            url.fragment = fragment
            return url
        return _set_qf(url, query, fragment)
    if url.path and not (url.scheme == "file" and len(url.path) == 1
                         and _is_windows_drive(url.path[0], True)):
        url.path.pop()
    _append_path(url, path_text)
    return _set_qf(url, query, fragment)


def _parse_file(rest: str, base: ParsedURL | None) -> ParsedURL:
    url = ParsedURL("file", host="")
    if rest[:2] in ("//", "\\\\", "/\\", "\\/"):
        remainder = _parse_authority(url, rest[2:])
        path_text, query, fragment = _split_rest(remainder)
        url.path = []
        _append_path(url, path_text[1:] if path_text[:1] in ("/", "\\") else path_text)
        return _set_qf(url, query, fragment)
    if rest[:1] in ("/", "\\"):
        if base is not None and base.scheme == "file":
            url.host = base.host
        path_text, query, fragment = _split_rest(rest)
        url.path = []
        _append_path(url, path_text[1:])
        return _set_qf(url, query, fragment)
    if base is not None and base.scheme == "file":
        return _resolve(rest, base)
    path_text, query, fragment = _split_rest(rest)
    url.path = []
    _append_path(url, path_text)
    return _set_qf(url, query, fragment)


def normalize(text: str | None) -> tuple[str | None, str | None, str | None, str | None]:
    """Return (url without fragment, host, scheme, error) for one string."""
    if text is None:
        return None, None, None, None
    try:
        u = parse(text)
    except URLError as exc:
        return None, None, None, ERROR_PREFIX + str(exc)
    return u.serialize(), (u.host if u.host is not None else None), u.scheme, None


def resolve(base: str | None, href: str | None) -> tuple[str | None, str | None, str | None]:
    """Resolve ``href`` against ``base``; return (url, host, scheme) or Nones."""
    if base is None or href is None:
        return None, None, None
    try:
        u = parse(href, _parse_base(base))
    except URLError:
        return None, None, None
    return u.serialize(), u.host, u.scheme


_BASE_CACHE: dict[str, ParsedURL] = {}


def _parse_base(base: str) -> ParsedURL:
    parsed = _BASE_CACHE.get(base)
    if parsed is None:
        parsed = parse(base)
        if len(_BASE_CACHE) > 4096:
            _BASE_CACHE.clear()
        _BASE_CACHE[base] = parsed
    return parsed
