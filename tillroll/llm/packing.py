"""Packing documents into training sequences of several permitted lengths.

Every sequence begins with the longest piece that is left.  For each permitted
length that holds it, the rest is filled on trial with the longest pieces that
still fit; the filling that costs least per token is kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillroll.llm.token_counts import WordCounts, word_counts

LENGTHS = (1024, 2048, 4096, 8192)
#: At this sequence length attention costs as much as the rest of a training step.
ATTENTION_LENGTH = 16384
#: Text that is packed together, in characters; more of it fills sequences better and takes more memory.
PACKED_TOGETHER = 24 << 20

_WORD = re.compile(r"\S+")


def step_cost(length: int) -> float:
    """Relative cost of one sequence: linear layers and quadratic attention."""
    return length * (1 + length / ATTENTION_LENGTH)


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS, cost: Callable[[int], float] = step_cost) -> list[tuple[int, int, int]]:
    """Sequence number, offset and final sequence length for each size.

    Sizes lie between 1 and the largest length; equal sizes keep their order.
    """
    lengths = tuple(sorted(lengths))
    waiting: dict[int, list[int]] = {}
    for i in range(len(sizes) - 1, -1, -1):
        waiting.setdefault(sizes[i], []).append(i)
    present = sum(1 << size for size in waiting)  # bit s is set if a piece of size s is left

    def filling(room: int) -> tuple[float, int, list[tuple[int, int]]]:
        """Cost per token, final length, and how many pieces of which size."""
        taken, used, left = [], 0, present
        while fitting := left & ((2 << (room - used)) - 1):
            size = fitting.bit_length() - 1
            n = min(len(waiting[size]), (room - used) // size)
            taken.append((size, n))
            used += n * size
            left = fitting ^ (1 << size)
        final = next(c for c in lengths if c >= used)
        return cost(final) / used, final, taken

    placed: list[tuple[int, int, int]] = [(0, 0, 0)] * len(sizes)
    sequence = 0
    while present:
        longest = present.bit_length() - 1
        _, final, taken = min((filling(c) for c in lengths if c >= longest), key=lambda f: f[:2])
        offset = 0
        for size, n in taken:
            for _ in range(n):
                placed[waiting[size].pop()] = (sequence, offset, final)
                offset += size
            if not waiting[size]:
                present ^= 1 << size
        sequence += 1
    return placed


def split_text(text: str, counts: WordCounts, longest: int) -> list[tuple[str, int]]:
    """A text in pieces of at most ``longest`` tokens, cut before words, with their token counts.

    A word that is longer by itself is cut within.
    """
    total = counts.count(text)
    if total <= longest:
        return [(text, total)]
    pieces, start, tokens = [], 0, 0
    for word in _WORD.finditer(text):
        at, end = word.span()
        n = counts.count(text[at:end])
        if tokens + n > longest and tokens:
            pieces.append((text[start:at], tokens))
            start, tokens = at, 0
        if n > longest:
            # Every token has at least one byte of the lower-cased text, a character at most twelve.
            step = max(1, longest // 12)
            for cut in range(at, end - step, step):
                pieces.append((text[start : cut + step], counts.count(text[start : cut + step])))
                start = cut + step
            n = counts.count(text[start:end])
        tokens += n
    pieces.append((text[start:], tokens))
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Every document's pieces with their place in a training sequence.

    Returns (sequence, length, position, doc_id, piece, text, n_tokens): the
    piece's text stands at token ``position`` of ``sequence``, which has room
    for ``length`` tokens.  Joining a document's pieces in order gives its
    whole text.  Texts without tokens (null, empty, blank) need no room: they
    come back with null sequence, length and position.  Repeated rows are
    packed as often as they come.  Nothing is shuffled: each task packs the
    texts it reads, about ``PACKED_TOGETHER`` characters at a time.
    """
    on_worker = word_counts(docs.sparkSession, tokenizer)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    longest = max(lengths)

    def packed(rows: list[tuple], first: int, kind: pa.DataType) -> tuple[pa.RecordBatch, int]:
        filled = [i for i, r in enumerate(rows) if r[3]]
        places = best_fit([rows[i][3] for i in filled], lengths)
        columns: list[list] = [[None] * len(rows) for _ in range(3)]
        for i, (sequence, offset, length) in zip(filled, places):
            columns[0][i], columns[1][i], columns[2][i] = first + sequence, length, offset
        ids, numbers, texts, tokens = zip(*rows)
        batch = pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32()),
             pa.array(ids, kind), pa.array(numbers, pa.int32()), pa.array(texts, pa.string()), pa.array(tokens, pa.int32())],
            ["sequence", "length", "position", "doc_id", "piece", "text", "n_tokens"],
        )
        return batch, first + 1 + max((p[0] for p in places), default=-1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = on_worker()
        first = TaskContext.get().partitionId() << 36
        rows, size, kind = [], 0, None
        for batch in batches:
            kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                for number, (piece, n) in enumerate(split_text(text, counts, longest) if text else [(text, 0)]):
                    rows.append((doc_id, number, piece, n))
                size += len(text or "")
                if size >= PACKED_TOGETHER:
                    done, first = packed(rows, first, kind)
                    yield done
                    rows, size = [], 0
        if rows:
            yield packed(rows, first, kind)[0]

    return docs.select("doc_id", "text").mapInArrow(
        run, f"sequence long, length int, position int, doc_id {id_type}, piece int, text string, n_tokens int"
    )
