"""Counts the tokens of texts without merging the words that are one token anyway.

Before counting, every string of the vocabulary is tokenized alone. Those that
come out as one token are whole tokens: a pre-token among them counts as one.
Only the other pre-tokens go through the merges.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from sparkfit.llm.tokens import EndMarks, PartCache, latin_pre_token, load_tokenizer, part_text, pre_tokens


def whole_tokens(path: str) -> frozenset[str]:
    """Pre-tokens that the tokenizer's merges turn into a single token."""
    tokenizer = load_tokenizer(path)
    word_end = tokenizer.model.end_of_word_suffix or ""
    words = (s.removesuffix(word_end) for s in tokenizer.get_vocab(with_added_tokens=False) if s.endswith(word_end))
    return frozenset(w for w in words if w and len(tokenizer.model.tokenize(w)) == 1)


def part_counter(path: str, whole: frozenset[str]) -> PartCache:
    """Token counts of text parts; parts with a special token's string are left to the tokenizer."""
    tokenizer = load_tokenizer(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    pre_token = latin_pre_token(tokenizer)

    def count(part: str) -> int:
        word = pre_token(part)
        if word is None:
            text = part_text(part)
            if any(s in text for s in special):
                return len(tokenizer.encode(text, add_special_tokens=False).ids)
        words = pre_tokens(tokenizer, text) if word is None else [word]
        return sum(1 if w in whole else len(tokenizer.model.tokenize(w)) for w in words)

    return PartCache(count, EndMarks(tokenizer))


_counters: dict[str, PartCache] = {}


def add_token_counts(documents: DataFrame, tokenizer: str, n_tokens: str = "n_tokens", text: str = "text") -> DataFrame:
    """Add the column ``n_tokens``: the ids that the tokenizer file ``tokenizer`` gives for ``text``.

    Null and empty texts have none. No special tokens are added, but their strings
    count as one token where a text holds them. Other columns and repeated rows stay;
    ``n_tokens`` must not be a column of ``documents``. Every executor needs the file.
    """
    whole = documents.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))  # at most the vocabulary

    @arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        if tokenizer not in _counters:
            _counters[tokenizer] = part_counter(tokenizer, whole.value)
        values = _counters[tokenizer].values
        return pa.array([sum(map(sum, values(t.as_py() or ""))) for t in texts], pa.int64())

    return documents.withColumn(n_tokens, count(F.col(text)))
