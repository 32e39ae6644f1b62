"""Scoring texts with an interpolated, modified Kneser-Ney bigram model.

The model is counted on the workers: each task counts the pairs of adjacent
tokens in what it reads, tasks that each own a range of hashes add the counts
up, and store them as sorted hash arrays in the shared folder.  Scoring tasks
map those files into memory and look up their tokens in sorted order, so a
task's memory does not depend on the size of the model.

A text's tokens are its words, A-Z lower-cased, and one end.  The end also
stands before the first word.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import blocks, hash_words, mix, pair_hash
from tillroll.runtime import run_dir

END = np.uint64(1)
#: Text handled at once, in bytes.
BLOCK = 4 << 20
#: Distinct pairs that a counting task holds before it hands them on.
HELD_PAIRS = 3_000_000
#: Tokens that make up more than this share of some texts from everywhere have their pairs spread over all ranges.
FREQUENT = 0.001
LOOKED_AT = 2000
#: Bytes of text whose pairs one range of hashes takes, about.
RANGE_BYTES = 64 << 20
_HEAD = np.uint64(24)
_REST = np.uint64(40)
_PAIR = np.dtype([("before", "<u8"), ("word", "<u8"), ("n", "<u8")])


def tokens(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: first index, end index, token hashes, and where each text's tokens begin."""
    for first, end, data, begins in blocks(texts, BLOCK):
        words, starts, _ = hash_words(data)
        ends = np.searchsorted(starts, np.append(begins[1:], len(data) + 1))
        yield first, end, np.insert(words, ends, END), np.concatenate([[0], ends[:-1]]) + np.arange(end - first)


def _before(sequence: np.ndarray) -> np.ndarray:
    return np.concatenate([[END], sequence[:-1]])


def pair_keys(before: np.ndarray, word: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """A pair's place in the model: ordered by its first token, frequent first tokens spread out."""
    pair = pair_hash(before, word)
    at = np.minimum(np.searchsorted(frequent, before), max(0, len(frequent) - 1))
    spread = frequent[at] == before if len(frequent) else np.zeros(len(before), bool)
    head = np.where(spread, mix(pair), before)
    return (head >> _REST << _REST) | (pair >> _HEAD)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of hashes each key falls in."""
    return ((keys >> _REST) * np.uint64(parts) >> _HEAD).astype(np.int64)


def _sum_by(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Order of the first of each distinct key, and the sums of ``values`` over equal keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.empty(0, np.int64)
    return order[first], *(np.add.reduceat(v[order], first) if len(keys) else v for v in values)


def packed(pairs: np.ndarray) -> Iterator[bytes]:
    """Pairs as bytes with counts of 32 bits; what exceeds these comes in further rounds."""
    while len(pairs):
        n = np.minimum(pairs["n"], 2**32 - 1).astype("<u4")
        yield pairs["before"].tobytes() + pairs["word"].tobytes() + n.tobytes()
        pairs = pairs[pairs["n"] > n].copy()
        pairs["n"] -= np.uint64(2**32 - 1)


def unpacked(data: pa.Buffer | bytes) -> np.ndarray:
    n = len(data) // 20
    pairs = np.empty(n, _PAIR)
    pairs["before"], pairs["word"] = np.frombuffer(data, "<u8", 2 * n).reshape(2, n)
    pairs["n"] = np.frombuffer(data, "<u4", n, 16 * n)
    return pairs


def _store(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write each array so that a repeated task replaces its own file in one step."""
    os.makedirs(folder, exist_ok=True)
    for key, values in arrays.items():
        unfinished = os.path.join(folder, f"{name}.{key}.{uuid.uuid4().hex}")
        with open(unfinished, "wb") as f:
            np.save(f, values)
        os.replace(unfinished, os.path.join(folder, f"{name}.{key}.npy"))


def _smallest(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _slices(parts: np.ndarray, count: int) -> Iterator[tuple[int, int, int]]:
    """Each part that occurs in sorted ``parts``, with its first and end index."""
    ends = np.searchsorted(parts, np.arange(count), "right")
    starts = np.concatenate([[0], ends[:-1]])
    for p in np.flatnonzero(ends > starts).tolist():
        yield p, int(starts[p]), int(ends[p])


@dataclass
class BigramModel:
    """Where the model's files are, and the totals and discounts that hold for all of it."""

    folder: str
    parts: int
    frequent: np.ndarray
    train_tokens: int
    distinct_tokens: int
    distinct_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    #: Share of the lower order's probability that its discounts leave to all tokens alike, unknown ones included.
    left_over: float

    def _column(self, name: str, key: str) -> np.ndarray:
        return np.load(os.path.join(self.folder, f"{name}.{key}.npy"), mmap_mode="r")

    def _look_up(self, kind: str, keys: np.ndarray, columns: list[str]) -> np.ndarray:
        """The columns' values for sorted ``keys``; zero where the model has no such key."""
        found = np.zeros((len(columns), len(keys)), np.float64)
        for p, a, b in _slices(part_of(keys, self.parts), self.parts):
            try:
                stored = self._column(f"{kind}-{p}", "hash")
            except FileNotFoundError:
                continue
            at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
            hit = np.flatnonzero(stored[at] == keys[a:b])
            for i, c in enumerate(columns):
                found[i, a + hit] = self._column(f"{kind}-{p}", c)[at[hit]]
        return found

    def score(self, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token of a sequence of whole texts: log10 by the model, log10 by counts alone, and its count."""
        distinct, which = np.unique(sequence, return_inverse=True)
        count, preceded, ones, twos, more = self._look_up("words", distinct, ["n", "preceded", "ones", "twos", "more"])
        d = self.word_discounts
        discount = d[np.minimum(preceded, 3).astype(np.int64)]
        kinds = max(1, self.distinct_pairs)
        lower = np.maximum(preceded - discount, 0) / kinds + self.left_over / (self.distinct_tokens + 1)

        before = _before(sequence)
        keys = pair_keys(before, sequence, self.frequent)
        order = np.argsort(keys)
        pairs = np.empty(len(keys))
        pairs[order] = self._look_up("pairs", keys[order], ["n"])[0]
        end = np.searchsorted(distinct, END)
        context = np.concatenate([[end], which[:-1]])
        total = count[context]
        d = self.pair_discounts
        saved = d[1] * ones[context] + d[2] * twos[context] + d[3] * more[context]
        seen = total > 0
        weight = np.where(seen, saved / np.maximum(total, 1), 1.0)
        direct = np.where(seen, np.maximum(pairs - d[np.minimum(pairs, 3).astype(np.int64)], 0) / np.maximum(total, 1), 0.0)
        base = (count + 0.1) / (self.train_tokens + 0.1 * (self.distinct_tokens + 1))
        return np.log10(direct + weight * lower[which]), np.log10(base)[which], count[which]


def discounts(counts_of_counts: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = (max(0, int(n or 0)) for n in counts_of_counts)
    if not (n1 and n2):
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 0.5]
    return np.array([0.0, *(min(max(d, 0.05), i + 0.95) for i, d in enumerate(found))])


def _local(uri: str) -> str:
    parsed = urlparse(uri)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"the model's files are mapped into memory, so {uri} must be a folder that all workers have mounted")
    return parsed.path


def frequent_tokens(texts: DataFrame) -> np.ndarray:
    """Hashes of the tokens that make up more than ``FREQUENT`` of the texts, sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, sequence, _ in tokens(batch.column(0).to_pylist()):
                words, n = np.unique(sequence, return_counts=True)
                # A token that is frequent in all is frequent somewhere.
                often = n > FREQUENT * len(sequence)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(words[often].view(np.int64), 0)), pa.array(np.append(n[often], len(sequence)))], ["word", "n"]
                )

    # The row for word 0 has the number of all tokens, and no more than 1 / FREQUENT words can reach their share of it.
    counted = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n")).limit(int(1 / FREQUENT) + 1).toArrow()
    word, n = top["word"].to_numpy(), top["n"].to_numpy()
    return np.sort(word[(n > FREQUENT * n.max(initial=0)) & (word != 0)].view(np.uint64))


def fit_bigrams(docs: DataFrame, text: str = "text", parts: int | None = None) -> BigramModel:
    """Count the whole texts of ``docs`` and store the model in the shared folder.

    Null and empty texts have no words but an end.  Repeated rows count as
    often as they come.  ``parts`` is the number of hash ranges, by default as
    many as the text's size asks for, and at least the session's number of
    shuffle partitions.
    """
    spark = docs.sparkSession
    folder = _local(run_dir(spark, "bigram-model"))
    texts = docs.select(F.col(text).alias("text"))
    rows, size = texts.agg(F.count("text"), F.sum(F.octet_length("text"))).first()
    parts = parts or max(int(spark.conf.get("spark.sql.shuffle.partitions")), (size or 0) // RANGE_BYTES)
    frequent = frequent_tokens(texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < LOOKED_AT / max(1, rows) * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            for _, _, sequence, _ in tokens(batch.column(0).to_pylist()):
                before = _before(sequence)
                keys = pair_keys(before, sequence, frequent)
                kept, n = _sum_by(keys, np.ones(len(keys), np.uint32))
                pairs = np.empty(len(kept), _PAIR)
                pairs["before"], pairs["word"], pairs["n"] = before[kept], sequence[kept], n
                held.append((keys[kept], pairs))
                size += len(kept)
                if size >= HELD_PAIRS:
                    yield from hand_on(held)
                    held, size = [], 0
        if held:
            yield from hand_on(held)

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, pairs = (np.concatenate(x) for x in zip(*held))
        kept, n = _sum_by(keys, pairs["n"])
        pairs = pairs[kept]
        pairs["n"] = n
        return keys[kept], pairs

    def hand_on(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, pairs = merged(held)
        rows = [(p, data) for p, a, b in _slices(part_of(keys, parts), parts) for data in packed(pairs[a:b])]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["part", "data"])

    def add_pairs(key: tuple, table: pa.Table) -> pa.Table:
        held = []
        for data in table.column("data"):
            pairs = unpacked(data.as_buffer())
            held.append((pair_keys(pairs["before"], pairs["word"], frequent), pairs))
        keys, pairs = merged(held)
        _store(folder, f"pairs-{key[0].as_py()}", {"hash": keys, "n": _smallest(pairs["n"])})
        n = pairs["n"]
        one = np.ones(len(n), np.uint64)
        kept, total, preceded = _sum_by(pairs["word"], n, one)
        as_word = pairs["word"][kept]
        kept, *follow = _sum_by(pairs["before"], *((n == i).astype(np.uint64) for i in (1, 2)), (n > 2).astype(np.uint64))
        as_context = pairs["before"][kept]
        rows = []
        for kind, words, columns in ((0, as_word, [total, preceded]), (1, as_context, follow)):
            for p, a, b in _slices(part_of(words, parts), parts):
                rows.append((p, kind, b"".join(c[a:b].astype("<u8").tobytes() for c in (words, *columns))))
        fours = [int(np.count_nonzero(n == i)) for i in (1, 2, 3, 4)]
        rows.append((parts, 2, np.array([len(n), *fours], "<u8").tobytes()))
        return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "kind": pa.array([r[1] for r in rows], pa.int32()),
                         "data": pa.array([r[2] for r in rows], pa.binary())})

    def add_words(key: tuple, table: pa.Table) -> pa.Table:
        part = key[0].as_py()
        if part == parts:
            totals = sum(np.frombuffer(d.as_buffer(), "<u8").astype(np.int64) for d in table.column("data"))
            return pa.table({"kind": ["pairs"], "totals": pa.array([totals.tolist()], pa.list_(pa.int64()))})
        words, values = [], []
        for kind, data in zip(table.column("kind").to_pylist(), table.column("data")):
            columns = np.frombuffer(data.as_buffer(), "<u8").reshape(3 + kind, -1)
            words.append(columns[0])
            own = np.zeros((5, columns.shape[1]), np.uint64)
            own[2 * kind : 2 * kind + len(columns) - 1] = columns[1:]
            values.append(own)
        word, value = np.concatenate(words), np.concatenate(values, axis=1)
        kept, *sums = _sum_by(word, *value)
        names = ["n", "preceded", "ones", "twos", "more"]
        _store(folder, f"words-{part}", {"hash": word[kept]} | {c: _smallest(v) for c, v in zip(names, sums)})
        n, preceded = sums[0], sums[1]
        known = n > 0
        fours = [int(np.count_nonzero(preceded == i)) for i in (1, 2, 3, 4)]
        totals = [int(n.sum()), int(known.sum()), *fours, int(np.count_nonzero(preceded > 2))]
        return pa.table({"kind": ["words"], "totals": pa.array([totals], pa.list_(pa.int64()))})

    counted = texts.mapInArrow(count, "part int, data binary").groupBy("part").applyInArrow(add_pairs, "part int, kind int, data binary")
    totals = counted.groupBy("part").applyInArrow(add_words, "kind string, totals array<long>")
    summed = totals.select("kind", F.posexplode("totals")).groupBy("kind", "pos").agg(F.sum("col").alias("n")).collect()
    found = {(r["kind"], r["pos"]): r["n"] for r in summed}
    word_totals = [found.get(("words", i), 0) for i in range(7)]
    pair_totals = [found.get(("pairs", i), 0) for i in range(5)]
    word_discounts = discounts(word_totals[2:6])
    taken = float(np.dot(word_discounts[1:], [word_totals[2], word_totals[3], word_totals[6]]))
    return BigramModel(
        folder, parts, frequent, word_totals[0], word_totals[1], pair_totals[0], discounts(pair_totals[1:]), word_discounts,
        taken / pair_totals[0] if pair_totals[0] else 1.0,
    )


def score_texts(docs: DataFrame, model: BigramModel, text: str = "text") -> DataFrame:
    """``docs`` without its text, with n_tokens, n_known, base_score, score and perplexity.

    ``score`` is the model's log10 probability of the whole text, ``base_score``
    that of its tokens by their smoothed counts alone; ``n_known`` counts the
    tokens that the model was trained on.  A null or empty text is one end.
    """
    added = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double", "perplexity": "double"}
    kept = [c for c in docs.columns if c != text and c not in added]
    schema = docs.select(*kept).withColumns({c: F.lit(0).cast(t) for c, t in added.items()}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, sequence, begins in tokens(batch.column(0).to_pylist()):
                by_model, by_count, count = model.score(sequence)
                n = np.diff(np.append(begins, len(sequence)))
                sums = [np.add.reduceat(v, begins) for v in ((count > 0).astype(np.int64), by_count, by_model)]
                found.append([n, *sums, 10 ** (-sums[2] / n)])
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)] if found else [pa.array([], t) for t in schema_types]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], schema.names)

    schema_types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
    return docs.select(text, *kept).mapInArrow(run, schema)
