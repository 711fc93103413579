"""Token ids of whole texts, with the ids of words that were seen before taken from a cache.

A pre-token never spans a place where a space follows a character that is not
white space. So a text is split at such places and each distinct part goes
through the tokenizers library once per worker process, not once per occurrence.
"""

from __future__ import annotations

import functools
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator

SPLIT = re.compile(r"(?<=\S) ")

# Marks the first part of a text, which has no space before it. It cannot occur in valid text.
START = "\ud800"

# The last letter of the Latin blocks whose letters and cases have been stable in Unicode.
LAST_LATIN = "\u017f"

# Characters that byte-level tokenizers use for bytes which are no printable Latin-1 characters.
BYTE_LETTERS = {byte: byte + 162 for byte in range(127, 161)} | {173: 323}

SLICE_CHARS = 1 << 20
CACHED_PARTS = 300_000

# Marks for parts that occurred before, by their hash.
SEEN_SLOTS = 1 << 22


def split_parts(text: str, size: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Parts of ``text`` in lists that cover about ``size`` characters each.

    Every part but the first stands for itself with one space before it.
    """
    start, mark = 0, START
    while start <= len(text):
        cut = SPLIT.search(text, start + size)
        parts = SPLIT.split(text[start : cut.start() if cut else len(text)])
        parts[0] = mark + parts[0]
        yield parts
        start, mark = cut.end() if cut else len(text) + 1, ""


def part_text(part: str) -> str:
    """The characters that a part stands for."""
    return part[1:] if part.startswith(START) else " " + part


class PartCache:
    """Values of text parts, as ``compute`` gives them; the value of joined parts is the sum of theirs.

    A part is kept from its second occurrence on, as most parts occur only once. Once
    ``limit`` parts are known, further ones are computed each time they occur.
    Frequent parts are known by then, unless the texts change: when a quarter of the
    parts are new, learning starts again.
    """

    def __init__(self, compute: Callable[[str], object], marks: "EndMarks | None" = None, limit: int = CACHED_PARTS):
        self.compute, self.marks, self.limit, self.known = compute, marks, limit, {}
        self.asked = self.missed = 0
        self.seen = bytearray(SEEN_SLOTS)

    def _value(self, part: str):
        value = self.known.get(part)
        return self._new_value(part) if value is None else value

    def _new_value(self, part: str):
        """The value of an unknown part; marks at its end are looked up apart where the tokenizer parts them too."""
        word = part.rstrip(self.marks.marks) if self.marks else part
        if len(word) < len(part) and self.marks.stand_apart(word[-1:]):
            value = self._value(word) + self._value(START + part[len(word) :])
        else:
            value = self.compute(part)
        slot = hash(part) % SEEN_SLOTS
        if self.seen[slot] and len(self.known) < self.limit:
            self.known[part] = value
        self.seen[slot] = 1
        return value

    def values(self, text: str) -> Iterator[list]:
        for parts in split_parts(text):
            values, at = list(map(self.known.get, parts)), -1
            missed = values.count(None)
            for _ in range(missed):
                at = values.index(None, at + 1)
                values[at] = self._value(parts[at])
            if len(self.known) >= self.limit:
                self.asked += len(parts)
                self.missed += missed
            if self.asked > self.limit:
                if 4 * self.missed > self.asked:
                    self.known, self.seen = {}, bytearray(SEEN_SLOTS)
                self.asked = self.missed = 0
            yield values


@functools.cache
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, once per process and without threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pre_tokens(tokenizer, text: str) -> list[str]:
    """The strings that the tokenizer's merges get for ``text``."""
    if tokenizer.normalizer:
        text = tokenizer.normalizer.normalize_str(text)
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


class EndMarks:
    """ASCII punctuation that is a pre-token of its own behind a word.

    An apostrophe may begin an ending, and marks in special tokens may belong to one;
    both are left out.
    """

    def __init__(self, tokenizer):
        special = "'" + "".join(t.content for t in tokenizer.get_added_tokens_decoder().values())
        self.marks = "".join(c for c in string.punctuation if c not in special)
        self.tokenizer, self.tried = tokenizer, {}

    def stand_apart(self, last: str) -> bool:
        """Whether marks part from the character ``last``: not if it ends with a combining mark once normalised."""
        if not last.isalpha():
            return False
        if last not in self.tried:
            alone, together = (pre_tokens(self.tokenizer, last + end) for end in ("", ","))
            self.tried[last] = together == [*alone, *pre_tokens(self.tokenizer, ",")]
        return self.tried[last]


def latin_pre_token(tokenizer) -> Callable[[str], str | None]:
    """A quick way to the pre-token of a part that is a Latin word; it gives None for any other part.

    Such a word is always one pre-token of a byte-level tokenizer. Whether that keeps
    the space and capitals is tried out once.
    """
    lead = pre_tokens(tokenizer, " a")[0][:-1]
    lower = pre_tokens(tokenizer, " A")[0].endswith("a")

    def pre_token(part: str) -> str | None:
        word = part.lower() if lower else part
        if not word.isalpha():
            return None
        if word.isascii():
            return lead + word
        return None if max(word) > LAST_LATIN else lead + word.encode().decode("latin-1").translate(BYTE_LETTERS)

    return pre_token


@functools.cache
def id_cache(path: str) -> PartCache:
    tokenizer = load_tokenizer(path)
    pre_token, merge = latin_pre_token(tokenizer), tokenizer.model.tokenize

    def encode(part: str) -> bytes:
        word = pre_token(part)
        if word is None:
            return array("I", tokenizer.encode(part_text(part), add_special_tokens=False).ids).tobytes()
        return array("I", [t.id for t in merge(word)]).tobytes()

    return PartCache(encode, EndMarks(tokenizer))


def encode_text(path: str, text: str | None) -> bytes:
    """The ids of ``text`` as unsigned 32-bit integers; null counts as empty."""
    return b"".join(b"".join(ids) for ids in id_cache(path).values(text or ""))
