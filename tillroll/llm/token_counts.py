"""Counting the tokens of whole texts without tokenizing them.

Most words of a text are in the tokenizer's vocabulary as a whole.  Which
strings are is established beforehand: each word-final vocabulary string is
encoded alone, and those that give exactly one token are whole tokens.  A
text's words are then looked up; only words that are not whole tokens go
through the tokenizer's merges, once per distinct word.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Distinct words a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Separators for Python's split that the tokenizer does not take as white space.
_CONTROLS = re.compile("[\x1c-\x1f]")


class WordCounts(dict):
    """Tokens per white-space-separated, lower-cased word."""

    def __init__(self, definition: str, whole: frozenset[str]):
        super().__init__()
        self.merge = Tokenizer.from_str(definition).model.tokenize
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        parsed = json.loads(definition)
        self.split = regex.compile(_split_pattern(parsed)).findall
        special = [regex.escape(t["content"]) for t in parsed["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.whole = whole

    def __missing__(self, word: str) -> int:
        n = 0
        for part in self.split(word):
            if part in self.whole:
                n += 1
            else:
                plain = part.isascii() and part.isprintable()
                n += len(self.merge(part if plain else self.as_bytes(part)[0][0]))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special and self.special.search(text):
            return len(self.special.findall(text)) + sum(self._plain(part) for part in self.special.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> int:
        # The tokenizer lower-cases letter by letter, so a final sigma is an ordinary one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if _CONTROLS.search(text):
            return sum(map(self.__getitem__, self.split(text)))
        return sum(map(self.__getitem__, text.split()))


def _split_pattern(parsed: dict) -> str:
    """The pattern of the words that the tokenizer merges within, white space left out."""
    steps = (parsed.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    normal = [n["type"] for n in (parsed.get("normalizer") or {}).get("normalizers", [])]
    first = steps[0]
    if first.get("type") != "Split" or first["behavior"] != "Removed" or not first["invert"] or normal != ["NFC", "Replace", "Lowercase"]:
        raise ValueError("token counts need a tokenizer that lower-cases, drops white space and splits words by a pattern")
    return first["pattern"]["Regex"]


def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that the tokenizer encodes, alone, as exactly one token."""
    tokenizer = Tokenizer.from_str(definition)
    split = regex.compile(_split_pattern(json.loads(definition))).findall
    words = {tokenizer.decode([i]).strip() for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if t.endswith("</w>")}
    words |= {t.removesuffix("</w>") for t in tokenizer.get_vocab(with_added_tokens=False)}
    alone = sorted(w for w in words if split(w) == [w])
    return frozenset(w for w, e in zip(alone, tokenizer.encode_batch(alone, add_special_tokens=False)) if len(e.ids) == 1)


@lru_cache(maxsize=2)
def _counts(name: str, definition: str, whole: frozenset[str]) -> WordCounts:
    return WordCounts(definition, whole)


def word_counts(spark: SparkSession, tokenizer: str) -> Callable[[], WordCounts]:
    """A function that gives each worker its word counts for the tokenizer in a file.

    The tokenizer is sent to the workers with the job; its size is that of the
    vocabulary file, whatever the data.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    sent = spark.sparkContext.broadcast((os.path.basename(tokenizer), definition, whole_tokens(definition)))
    return lambda: _counts(*sent.value)


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``: what the tokenizer in the file ``tokenizer`` gives for each whole text.

    No begin or end token is added and nothing is cut or padded; a special
    token's string inside a text counts as that token.  Null and empty texts
    have no tokens.
    """
    on_worker = word_counts(docs.sparkSession, tokenizer)
    schema = docs.drop("n_tokens").withColumn("n_tokens", F.lit(0).cast("long")).schema
    at = docs.drop("n_tokens").columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = on_worker()
        for batch in batches:
            n = pa.array([counts.count(t.as_py()) for t in batch.column(at)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, n], schema.names)

    return docs.drop("n_tokens").mapInArrow(run, schema)
