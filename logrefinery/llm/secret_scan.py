"""Secrets in texts: pattern matches, and keys and signed tokens confirmed by decoding their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import DataFrame

from logrefinery.llm.common import kept_spans, map_texts

# Kinds in the order in which spans with the same start are listed.  The first
# three are plain patterns, the others are confirmed by their structure.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "signed_token")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Candidates for structural checks: whole runs of base64 or hex, PEM bodies and dotted tokens.
# In source and JSON strings a run may follow an escaped line break, whose letter is not part of it.
_ESCAPED = r"(?<=\\[nrt])|(?!(?<=\\)[nrt])"
_BASE64 = re.compile(rf"(?:{_ESCAPED}(?<![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{{40,}}={{0,2}}")
_HEX_ANY = re.compile(rf"(?:{_ESCAPED}(?<![0-9A-Za-z]))(?:[0-9a-f]{{64,}}|[0-9A-F]{{64,}})(?![0-9A-Za-z])")
_PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]{0,40})PRIVATE KEY-----([^-]*)-----END \1PRIVATE KEY-----")
_SIGNED = re.compile(rf"(?:{_ESCAPED}(?<![A-Za-z0-9_-]))[A-Za-z0-9_-]{{8,}}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

# What stands between the base64 lines of a key: white space, its escapes, escaped
# padding, and quote marks with the operators that join strings.
_BETWEEN = re.compile(r"""\\+(?:u000[aAdD]|u003[dD]|[nrt])?|["'][\s+.,\\]*["']|["'\s]""")

_INTEGER, _BYTES, _OBJECT, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of consecutive DER values that fill ``data`` exactly, else None."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at : at + wide], "big"), at + wide
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def is_private_key(data: bytes) -> bool:
    """Whether bytes are one private key: RSA, elliptic curve, PKCS#8 or OpenSSH, with consistent inner lengths."""
    if data.startswith(b"openssh-key-v1\0"):
        at, fields = 15, 0
        while at + 4 <= len(data) and fields < 3:
            at += 4 + int.from_bytes(data[at : at + 4], "big")
            fields += 1
        return fields == 3 and at < len(data)
    outer = _fields(data) if data[:1] == bytes([_SEQUENCE]) else None
    if not outer or len(outer) != 1:
        return False
    inner = _fields(outer[0][1]) or []
    tags = [tag for tag, _ in inner]
    if len(inner) < 2 or tags[0] != _INTEGER or len(inner[0][1]) != 1:
        return False
    if tags[:9] == [_INTEGER] * 9:
        return True
    if tags[:3] == [_INTEGER, _SEQUENCE, _BYTES]:
        kind = _fields(inner[1][1])
        return bool(kind) and kind[0][0] == _OBJECT
    return inner[0][1] == b"\1" and tags[1] == _BYTES and len(inner[1][1]) in (28, 32, 48, 66)


def _decoded(text: str) -> bytes:
    plain = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(text: str) -> bool:
    """Whether dotted base64url text starts with a JSON header that names an algorithm, before a JSON payload."""
    head, payload = (_decoded(part) for part in text.split(".")[:2])
    if head[:1] != b"{" or payload[:1] != b"{":
        return False
    try:
        fields = json.loads(head)
        json.loads(payload)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields.get("alg"), str)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping pattern matches per kind, as ``kind, start, end`` in code points."""
    out = []
    if ":" in text or "=" in text:
        out += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        out += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return out + [("hex", *m.span()) for m in _HEX.finditer(text)]


def structured_spans(text: str) -> list[tuple[str, int, int]]:
    """Private keys and signed tokens whose decoded structure is consistent."""
    out = []
    if "PRIVATE KEY" in text:
        out += [("private_key", *m.span()) for m in _PEM.finditer(text) if is_private_key(_decoded(_BETWEEN.sub("", m[2])))]
    within = lambda m: any(a <= m.start() and m.end() <= b for _, a, b in out)
    for m in _BASE64.finditer(text):
        if is_private_key(_decoded(m[0])) and not within(m):
            out.append(("private_key", *m.span()))
    for m in _HEX_ANY.finditer(text):
        if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            out.append(("private_key", *m.span()))
    if "." in text and "ey" in text:
        out += [("signed_token", *m.span()) for m in _SIGNED.finditer(text) if is_signed_token(m[0])]
    return out


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, base_spans, spans`` of every document, each ``kind:start:end`` joined by commas, and counts per base kind.

    ``base_spans`` holds pattern matches only; ``spans`` adds what decoding
    confirmed.  Null and empty texts have no spans; repeated rows are scanned
    one by one; other columns are ignored.
    """

    def start():
        def compute(texts: list) -> dict:
            base = [base_spans(t or "") for t in texts]
            more = [structured_spans(t or "") for t in texts]
            made = {f"n_{kind}": [sum(s[0] == kind for s in found) for found in base] for kind in BASE_KINDS}
            made["base_spans"] = [kept_spans(found, KINDS) for found in base]
            made["spans"] = [kept_spans(found + added, KINDS) for found, added in zip(base, more)]
            return made

        return compute

    added = "n_assign bigint, n_access bigint, n_hex bigint, base_spans string, spans string"
    return map_texts(docs.select(key, text), added, start, text)
