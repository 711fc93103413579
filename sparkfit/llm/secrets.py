"""Finds credentials in texts.

An Aho-Corasick automaton finds the keywords of all kinds in one pass. Only where
a keyword stands does a regular expression, anchored there, read on. Access tokens
that carry a checksum count only if it is right.
"""

import functools
import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked")

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ASSIGN_VALUE = 6

ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
ACCESS_LENGTH = 20

HEX_LENGTH = 24

# Prefixes of access tokens that end in six base-62 digits of the CRC-32 of the thirty characters before.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
CHECKED = re.compile(rb"(?:gh[opsur]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
HEX_MASK = bytes(ord("x") if chr(b) in "0123456789abcdef" else ord(" ") for b in range(256))
HEX_RUN = re.compile(rb"x+")

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def checksum(body: bytes) -> bytes:
    """Six base-62 digits of the CRC-32 of ``body``."""
    number, digits = zlib.crc32(body), b""
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits = BASE62[digit : digit + 1] + digits
    return digits


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGN_WORDS), ("access", ("akia",)), ("checked", CHECKED_PREFIXES)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def _accepts(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= ASSIGN_VALUE
    if kind == "access":
        return len(match[0]) >= ACCESS_LENGTH
    return checksum(match[1]) == match[2]


PATTERNS = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}


def find_secrets(text: str | None) -> list[dict]:
    """Spans of secrets in code points, end exclusive, by start and then kind."""
    data = (text or "").encode()
    found: list[tuple[int, int, int]] = []
    read = dict.fromkeys(PATTERNS, 0)  # where the last match of a kind ended
    # One character a byte, so that places in the decoded text are places in the data.
    for last, (kind, length) in _keywords().iter(data.translate(LOWER).decode("latin-1")):
        start = last - length + 1
        if start >= read[kind] and (match := PATTERNS[kind].match(data, start)):
            read[kind] = match.end()
            if _accepts(kind, match):
                found.append((start, KINDS.index(kind), match.end()))
    mask = data.translate(HEX_MASK)
    at = mask.find(b"x" * HEX_LENGTH)
    while at >= 0:
        end = HEX_RUN.match(mask, at).end()
        found.append((at, KINDS.index("hex"), end))
        at = mask.find(b"x" * HEX_LENGTH, end)
    spans, read_bytes, read_chars = [], 0, 0
    for start, kind, end in sorted(found):
        read_chars += len(data[read_bytes:start].decode())
        read_bytes = start
        spans.append({"kind": KINDS[kind], "start": read_chars, "end": read_chars + end - start})
    return spans


def add_secret_spans(documents: DataFrame, spans: str = "spans", text: str = "text") -> DataFrame:
    """Add the column ``spans``: kind, start and end (code points, exclusive) of each secret in ``text``.

    Null and empty texts have none. Other columns and repeated rows stay; ``spans``
    must not be a column of ``documents``. Kinds: ``assign`` (a value given to a
    password-like name), ``access`` (a cloud access key), ``hex`` (a long run of hex
    digits), ``checked`` (an access token with a right checksum). Spans of one kind
    do not overlap.
    """

    @arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array((find_secrets(t.as_py()) for t in texts), SPANS_ARROW)

    return documents.withColumn(spans, find(F.col(text)))
