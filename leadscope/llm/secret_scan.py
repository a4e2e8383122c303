"""Secrets in text: patterns, and encoded keys and tokens confirmed by their structure.

A long base64 or hex run is reported only if it decodes to something that is
built like a secret: nested ASN.1 lengths that add up (private keys,
certificates), the length-prefixed fields of an SSH key, or a signed token
whose header is JSON and names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import DataFrame, SparkSession

from leadscope.llm.spans import Span, report_spans
from leadscope.llm.tables import documents

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "jwt", "der", "ssh")

_ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_JWT = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
# A line break may be written out as \\n, as in JSON; what follows it starts a line too.
_ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/_-])(?!(?<=\\)[nr])|(?<=\\n))[A-Za-z0-9+/_-]{40,}")
_NEXT_LINE = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*(?!----)([A-Za-z0-9+/_-]+)")
_PADDING = re.compile(r"={0,2}")
_HEX_ONLY = re.compile(r"[0-9A-Fa-f]+")
_OPENSSH = b"openssh-key-v1\0"
#: Fields of public SSH keys, the name of the type included.
_SSH_FIELDS = {
    b"ssh-ed25519": 2,
    b"ssh-rsa": 3,
    b"ssh-dss": 5,
    b"ecdsa-sha2-nistp256": 3,
    b"ecdsa-sha2-nistp384": 3,
    b"ecdsa-sha2-nistp521": 3,
    b"sk-ssh-ed25519@openssh.com": 3,
    b"sk-ecdsa-sha2-nistp256@openssh.com": 4,
}


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches per kind; those that are too short are dropped."""
    spans: list[Span] = []
    if "=" in text or ":" in text:
        spans += [
            ("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6
        ]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [("hex", *m.span()) for m in _HEX.finditer(text)]


def nested_lengths(data: bytes) -> bool:
    """Whether ``data`` is one ASN.1 SEQUENCE whose parts' lengths fill it exactly."""
    if len(data) < 16 or data[0] != 0x30:
        return False
    ends, at, parts = [], 0, 0
    while at < len(data) or ends:
        while ends and at == ends[-1]:
            ends.pop()
        if at == len(data):
            return not ends and parts >= 3
        limit = ends[-1] if ends else len(data)
        if at + 2 > limit:
            return False
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > limit:
                return False
            size = int.from_bytes(data[at : at + n], "big")
            at += n
        if at + size > limit or (parts == 0 and at + size != len(data)):
            return False
        parts += 1
        if tag & 0x20:
            ends.append(at + size)
        else:
            at += size
    return parts >= 3


def sequence_size(head: bytes) -> int:
    """Size that the ASN.1 SEQUENCE starting with ``head`` gives itself, or 0 if there is none."""
    if len(head) < 6 or head[0] != 0x30:
        return 0
    n = head[1] & 0x7F if head[1] & 0x80 else 0
    if n > 4 or head[1] == 0x80:
        return 0
    return 2 + n + (int.from_bytes(head[2 : 2 + n], "big") if n else head[1])


def _fields_end(data: bytes, at: int, fields: int) -> int:
    """Where so many length-prefixed fields from ``at`` on end, or a place past ``data`` if it is too short."""
    for _ in range(fields):
        at += 4 + (int.from_bytes(data[at : at + 4], "big") if at + 4 <= len(data) else 0)
        if at > len(data):
            break
    return at


def ssh_size(data: bytes) -> int:
    """Size that the SSH key starting with ``data`` gives itself, or 0 if there is none.

    Over the length of ``data``, it is only the least that the key needs to tell more.
    """
    if data.startswith(_OPENSSH):
        # Cipher, key derivation and its options; the number of keys, always 1; a public and a private part.
        at = _fields_end(data, len(_OPENSSH), 3)
        if at + 4 > len(data):
            return at + 4
        return _fields_end(data, at + 4, 2) if data[at : at + 4] == b"\0\0\0\1" else 0
    name = data[4 : 4 + int.from_bytes(data[:4], "big")]
    if not name.startswith((b"ssh-", b"ecdsa-", b"sk-")):
        return 0
    if name in _SSH_FIELDS:
        return _fields_end(data, 0, _SSH_FIELDS[name])
    at = 0  # of another type, such as a certificate: all fields of the line
    while at < len(data):
        at = _fields_end(data, at, 1)
    return at if at == len(data) else 0


def _decoded(run: str) -> bytes:
    run = run.translate({ord("-"): "+", ord("_"): "/"})
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4))
    except binascii.Error:
        return b""


def signed_token(header: str) -> bool:
    """Whether a token's first part is a JSON header that names an algorithm."""
    try:
        parsed = json.loads(_decoded(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(parsed, dict) and isinstance(parsed.get("alg"), str)


def _lines(text: str, begin: int, end: int, most: int) -> tuple[str, dict[int, int]]:
    """An encoded run over its lines until it has ``most`` characters.

    Also where each line ends in the text, by the number of characters up to there.
    """
    parts, length = [text[begin:end]], end - begin
    ends = {length: end}
    while length < most and (line := _NEXT_LINE.match(text, end)):
        parts.append(line[1])
        length, end = length + len(line[1]), line.end()
        ends[length] = end
    return "".join(parts), ends


def key_at(text: str, begin: int, end: int) -> Span | None:
    """The key whose first encoded line is ``text[begin:end]``, if its structure holds.

    A key tells its own size, so it ends there, whatever text follows; that must
    be the end of a line. Padding belongs to the span.
    """
    in_hex = _HEX_ONLY.fullmatch(text, begin, end) is not None

    def digits(size: int) -> int:
        return 2 * size if in_hex else -(-4 * size // 3)

    def decoded(run: str) -> bytes:
        if in_hex:
            run = _HEX_ONLY.match(run)[0]
            return bytes.fromhex(run[: len(run) // 2 * 2])
        return _decoded(run[: len(run) - (len(run) % 4 == 1)])

    def whole(size: int) -> tuple[bytes, int | None]:
        """What the first ``size`` bytes are decoded from, by lines, and where they end if a line does."""
        if digits(size) > len(text) - begin:
            return b"", None
        run, ends = _lines(text, begin, end, digits(size))
        return decoded(run), ends.get(digits(size))

    head = decoded(text[begin : begin + 40])
    if size := sequence_size(head):
        data, stop = whole(size)
        kind = "der" if stop and nested_lengths(data[:size]) else None
    else:
        data = decoded(text[begin:end])
        size, stop = ssh_size(data), None
        while size > len(data):
            known = len(data)
            data, _ = whole(size)
            if len(data) <= known:
                return None
            size = ssh_size(data)
        if size:
            _, stop = whole(size)
        kind = "ssh" if stop else None
    return None if kind is None else (kind, begin, _PADDING.match(text, stop).end())


def confirmed_spans(text: str) -> list[Span]:
    """Encoded keys and signed tokens whose decoded structure holds."""
    spans: list[Span] = []
    if "eyJ" in text:
        spans += [("jwt", *m.span()) for m in _JWT.finditer(text) if signed_token(m[1])]
    done = 0
    for m in _ENCODED.finditer(text):
        if m.start() >= done and (key := key_at(text, *m.span())):
            spans.append(key)
            done = key[2]
    return spans


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every whole text, one row per document.

    A null or empty text has no spans. Spans of different kinds may overlap.
    Repeated rows give repeated results; columns other than ``doc_id`` and
    ``text`` are ignored; an empty table gives no rows.
    """

    def finder():
        return lambda texts: [(base_spans(t), confirmed_spans(t)) for t in texts]

    return report_spans(docs, finder, BASE_KINDS, KINDS)


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets found in all documents."""
    return scan_secrets(documents(spark, source_dir))
