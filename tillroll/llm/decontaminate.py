"""Finding benchmark text inside training documents, and cutting it out.

Each shard of training text is indexed once (an FM-index over word numbers:
suffix order, Burrows-Wheeler transform, wavelet ranks, sampled positions) and
all benchmark phrases are searched in it together, from their last word to
their first.  A phrase can only occur where every word belongs to some phrase,
so runs of such words are all that a shard's index has to hold.

A phrase is every window of ``window`` consecutive words of a benchmark item;
an item with fewer words is one phrase.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import carrying_other_columns
from tillroll.llm.spans import cut_spans
from tillroll.llm.words import NOT_ALPHANUMERIC, blocks, hash_words
from tillroll.runtime import run_dir

WINDOW = 10
#: Benchmark text whose phrases are held in memory together; a larger benchmark is divided.
PASS_BYTES = 8 << 20
_SAMPLE = 8


class FMIndex:
    """Backward search and location in a sequence of small positive numbers.

    ``text`` holds numbers below ``alphabet``, 0 between runs; patterns hold no 0.
    """

    def __init__(self, text: np.ndarray, alphabet: int):
        # A last symbol of its own makes every rotation of the text differ from the others.
        text, alphabet = np.append(text, alphabet), alphabet + 1
        order = _suffix_order(text)
        last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])
        self.levels = []
        for bit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            ones = (last >> bit) & 1
            ranks = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, ranks, len(ones) - int(ranks[-1])))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.last = text[order - 1]
        self.sampled = np.where(order % _SAMPLE == 0, order, -1)

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol stands before row ``ends`` of the transform."""
        starts = np.zeros_like(ends)
        for bit, ranks, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            starts = np.where(one, zeros + ranks[starts], starts - ranks[starts])
            ends = np.where(one, zeros + ranks[ends], ends - ranks[ends])
        return ends - starts

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that begin with each pattern, all of one length."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last), np.int64)
        alive = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[alive, column]
            low[alive] = self.before[symbols] + self.rank(symbols, low[alive])
            high[alive] = self.before[symbols] + self.rank(symbols, high[alive])
            alive = alive[low[alive] < high[alive]]
        high[low >= high] = low[low >= high]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes at ``rows`` begin: step back until a sampled position."""
        steps = np.zeros_like(rows)
        rows = rows.copy()
        todo = np.flatnonzero(self.sampled[rows] < 0)
        while len(todo):
            at = rows[todo]
            rows[todo] = self.before[self.last[at]] + self.rank(self.last[at], at)
            steps[todo] += 1
            todo = todo[self.sampled[rows[todo]] < 0]
        return self.sampled[rows] + steps


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array, by doubling the length that decides the order.

    Suffixes are taken as rotations, so that stepping back is exact.
    """
    n = len(text)
    rank, length = text.astype(np.int64), 1
    while True:
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -length)
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = new
        length *= 2
        if new[-1] == n - 1 or length >= n:
            return order


@dataclass
class Phrases:
    """Distinct benchmark phrases by length, and the items that hold each."""

    vocabulary: np.ndarray
    patterns: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]

    @classmethod
    def of(cls, rows: list[tuple[str, str]], window: int) -> Phrases:
        found: dict[bytes, set[str]] = {}
        for item, text in rows:
            words = hash_words((text or "").encode("utf-8", "surrogatepass"), NOT_ALPHANUMERIC)[0]
            for i in range(max(min(len(words), 1), len(words) - window + 1)):
                found.setdefault(words[i : i + window].tobytes(), set()).add(item)
        vocabulary = np.unique(np.frombuffer(b"".join(found), np.uint64))
        patterns, items = {}, {}
        for length in sorted({len(p) // 8 for p in found}):
            same = [p for p in found if len(p) == 8 * length]
            words = np.frombuffer(b"".join(same), np.uint64).reshape(-1, length)
            patterns[length] = np.searchsorted(vocabulary, words) + 1
            items[length] = [sorted(found[p]) for p in same]
        return cls(vocabulary, patterns, items)

    def occurrences(self, words: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, int, list[str]]]:
        """First word, end word and items of every phrase found; ``texts`` numbers each word's text."""
        if not len(words) or not len(self.vocabulary):
            return
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[at] == words, at + 1, 0)
        for length, patterns in self.patterns.items():
            # Runs of words that phrases of this length use, within one text, and long enough to hold one.
            used = np.zeros(len(self.vocabulary) + 1, bool)
            used[patterns] = True
            inside = np.concatenate([[False], used[symbols], [False]])
            new_text = np.concatenate([[False], texts[1:] != texts[:-1]])
            begins = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_text))
            ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | np.append(new_text[1:], False))) + 1
            long_enough = ends - begins >= length
            begins, sizes = begins[long_enough], (ends - begins)[long_enough]
            if not len(begins):
                continue
            # Each run is followed by one 0, which maps to no word.
            offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
            source = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], sizes + 1)
            text = symbols[np.minimum(source, len(symbols) - 1)]
            text[offsets[1:] - 1] = 0
            index = FMIndex(text, len(self.vocabulary) + 1)
            low, high = index.search(patterns)
            times = high - low
            which = np.repeat(np.arange(len(patterns)), times)
            rows = np.arange(len(which)) + np.repeat(low - np.cumsum(times) + times, times)
            for start, i in zip(source[index.locate(rows)].tolist(), which.tolist()):
                yield start, start + length, self.items[length][i]


FOUND_TYPE = (
    "n_words long, hits array<struct<start:int,end:int>>, hit_items array<string>, cut array<struct<start:int,end:int>>"
)


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


@dataclass
class StoredPhrases:
    """Phrases of a large benchmark in files that workers read; iterating holds one part in memory at a time."""

    folder: str

    @classmethod
    def write(cls, items: DataFrame, parts: int, window: int) -> StoredPhrases:
        """Divide ``items`` (item_id, text) into ``parts`` by hash and store the phrases of each."""

        def build(part: pa.Table) -> pa.Table:
            phrases = Phrases.of(list(zip(part["item_id"].to_pylist(), part["text"].to_pylist())), window)
            return pa.table({"part": part["part"][:1], "phrases": pa.array([pickle.dumps(phrases)], pa.binary())})

        folder = run_dir(items.sparkSession, "benchmark-phrases")
        # Copies of an item would all land in one part.
        divided = items.distinct().withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
        divided.groupBy("part").applyInArrow(build, "part long, phrases binary").write.partitionBy("part").parquet(folder)
        return cls(folder)

    def __iter__(self) -> Iterator[Phrases]:
        files, path = fs.FileSystem.from_uri(self.folder)
        for part in files.get_file_info(fs.FileSelector(path)):
            if part.type == fs.FileType.Directory and os.path.basename(part.path).startswith("part="):
                for stored in pq.read_table(part.path, columns=["phrases"], filesystem=files)["phrases"]:
                    yield pickle.loads(stored.as_py())


def find_phrases(docs: DataFrame, parts: Iterable[Phrases], text: str) -> DataFrame:
    """``docs`` with the word count, hit word spans, hit items and hit bytes of each row, over all ``parts``."""
    names = docs.columns
    schema = docs.sparkSession.createDataFrame([], FOUND_TYPE).schema
    out = type(schema)([*docs.schema.fields, *schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index(text)).to_pylist()
            n = len(texts)
            counts = np.zeros(n, np.int64)
            hits: list[list] = [[] for _ in range(n)]
            items: list[set[str]] = [set() for _ in range(n)]
            cut: list[list] = [[] for _ in range(n)]
            for first, end, data, begins in blocks(texts, 4 << 20):
                words, starts, ends = hash_words(data, NOT_ALPHANUMERIC)
                owner = np.searchsorted(begins, starts, "right") - 1
                firsts = np.searchsorted(owner, np.arange(end - first + 1))
                counts[first:end] = np.diff(firsts)
                for phrases in parts:
                    for a, b, found in phrases.occurrences(words, owner):
                        doc = int(owner[a])
                        hits[first + doc].append((a - int(firsts[doc]), b - int(firsts[doc])))
                        items[first + doc].update(found)
                        cut[first + doc].append((int(starts[a] - begins[doc]), int(ends[b - 1] - begins[doc])))
            spans = [[{"start": a, "end": b} for a, b in _merge(h)] for h in hits]
            bytes_cut = [[{"start": a, "end": b} for a, b in _merge(h)] for h in cut]
            pairs = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts), pa.array(spans, pairs),
                 pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(bytes_cut, pairs)],
                out.names,
            )

    return docs.mapInArrow(run, out)


def match_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hits``, ``hit_items`` and ``cut`` for every row.

    ``hits`` are the merged word spans inside any occurrence of a phrase,
    ``cut`` the same spans in UTF-8 bytes, ``hit_items`` the benchmark items
    found, as strings.  Null texts have no words; null or wordless items find
    nothing; columns of docs with these names are replaced; an empty benchmark
    leaves every row without hits.

    The phrases of up to ``PASS_BYTES`` of benchmark text go out with the tasks.
    Those of a larger benchmark are written to the shared folder in parts of
    that size, which one Python stage reads in turn for each block of text; the
    workers must be able to open that folder.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    size = int(items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0])
    if size <= PASS_BYTES:
        parts = [Phrases.of([tuple(r) for r in items.collect()], window)]
    else:
        parts = StoredPhrases.write(items, 1 + size // PASS_BYTES, window)
    return find_phrases(docs.drop("n_words", "hits", "hit_items", "cut"), parts, text)


def sha256_of_items(items: str = "hit_items"):
    """Lower-case hex digest of the comma-joined items, which are sorted as strings."""
    return F.sha2(F.concat_ws(",", F.col(items)), 256)


@carrying_other_columns
def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every benchmark passage cut from its text and ``n_chars`` brought up to date.

    Documents without benchmark text are unchanged; one with nothing left is dropped.
    """
    return cut_spans(match_benchmark(docs, benchmark, window=window), docs.columns)
