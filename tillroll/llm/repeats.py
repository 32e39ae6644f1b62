"""Byte strings that occur more than once in a collection of texts.

Every window of ``LENGTH`` bytes has an anchor: the short piece of it with the
smallest hash.  Neighbouring windows mostly share their anchor and form one
fragment.  Equal windows have equal anchors wherever they stand, so fragments
are brought together by anchor, and a suffix array over the fragments that meet
shows which windows are equal.  Fragments that are copies of each other are
recognised as such on the way, so that only one of them is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import stored
from tillroll.llm.suffixes import common_prefixes, suffix_array
from tillroll.llm.words import mix, sliding

LENGTH = 100
#: Bytes of an anchor.
ANCHOR = 40
ANCHORS = LENGTH - ANCHOR + 1
#: At most so many fragments with one anchor are sorted together; more are divided by the text around it.
GATHERED = 4096
#: Windows of a divided fragment that stay together, in each round of dividing.
DIVIDED = (8, 1)
#: Bytes hashed at once, and bytes sorted at once (more only if one anchor has more).
PIECE = 1 << 20
SORTED = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 24) - 1)

#: ``place`` holds three numbers: first window, number of windows, and how far after the first window the anchor begins.
FRAGMENT = "key long, content long, doc long, place long"
COLUMNS = ["key", "content", "doc", "place"]


def _packed(start: np.ndarray, windows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return start.astype(np.int64) << 16 | windows.astype(np.int64) << 8 | anchor.astype(np.int64)


def _unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 16, place >> 8 & 255, place & 255


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random-looking value per byte, and powers of the hash's base and of its inverse."""

    def powers(base: int) -> np.ndarray:
        steps = np.full(PIECE + LENGTH, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return mix(np.arange(1, 257, dtype=np.uint64)), powers(int(_BASE)), powers(pow(int(_BASE), -1, 1 << 64))


def _pieces(offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """First text, end text, first byte and end byte of stretches of whole texts of about ``PIECE`` bytes.

    Longer texts come in several overlapping stretches, so that each window is in one.
    """
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1)
        if end > row + 1 or offsets[end] - offsets[row] <= PIECE:
            yield row, end, int(offsets[row]), int(offsets[end])
        else:
            for start in range(int(offsets[row]), int(offsets[end]) - LENGTH + 1, PIECE):
                yield row, end, start, min(start + PIECE + LENGTH - 1, int(offsets[end]))
        row = end


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text begins and the last ends; nulls are empty."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8), offsets


def find_fragments(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fragments of the texts that begin at ``begins`` (the last entry is their end).

    Returns anchor hash, content hash, text number, first window, number of windows,
    and the anchor's place after the first window.
    """
    values, power, inverse = _tables()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(data) - ANCHOR + 1])
    smallest = (sliding(np.minimum, (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), ANCHORS) & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    whole = text[: len(smallest)] == text[LENGTH - 1 :]
    new = np.ones(len(smallest), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (text[1 : len(smallest)] != text[: len(smallest) - 1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(new)
    windows = np.diff(starts, append=len(smallest))
    starts, windows = starts[whole[starts]], windows[whole[starts]]
    ends = starts + windows + LENGTH - 1
    content = mix((sums[ends] - sums[starts]) * inverse[starts] + windows.astype(np.uint64))
    return hashes[smallest[starts]], content, text[starts], starts - begins[text[starts]], windows, smallest[starts] - starts


def fragments(docs: DataFrame) -> DataFrame:
    """The fragments of all texts of (doc, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _text_bytes(batch.column(1))
            for row, end, first, last in _pieces(offsets):
                if last - first < LENGTH:
                    continue
                begins = np.clip(offsets[row : end + 1], first, last) - first
                key, content, text, start, windows, anchor = find_fragments(data[first:last], begins)
                start = start + np.maximum(first - offsets[row + text], 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), batch.column(0).take(pa.array(text + row)),
                     pa.array(_packed(start, windows, anchor))],
                    COLUMNS,
                )

    return docs.select("doc", "text").where(F.octet_length("text") >= LENGTH).mapInArrow(run, FRAGMENT)


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted fragments: those that copy an earlier one, and the first ones that have others beside them.

    Fragments of a key that may continue in a neighbouring task are all
    returned, at least once per content.
    """
    last, held, several = None, None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        key, content = batch.column("key").to_numpy(), batch.column("content").to_numpy()
        new_key = np.concatenate([[last is None or key[0] != last[0]], key[1:] != key[:-1]])
        first = new_key | np.concatenate([[last is None or content[0] != last[1]], content[1:] != content[:-1]])
        run = np.cumsum(new_key)
        contents = np.bincount(run, first, minlength=2)
        contents[0] += 2 * several + (held is not None)
        contents[1] += 2 * (last is None)
        if held is not None and contents[0] > 1:
            yield _marked(held, False)
            held = None
        yield _marked(batch.filter(pa.array(~first)), True)
        yield _marked(batch.filter(pa.array(first & (contents[run] > 1))), False)
        several = contents[run[-1]] > 1
        if run[-1]:
            held = None if several else batch.slice(int(np.flatnonzero(first)[-1]), 1)
        last = key[-1], content[-1]
    if held is not None:
        yield _marked(held, False)


def _marked(batch: pa.RecordBatch, copy: bool) -> pa.RecordBatch:
    return batch.append_column("copy", pa.array(np.full(batch.num_rows, copy)))


def _cut(docs: DataFrame, wanted: DataFrame, width: int | None) -> DataFrame:
    """The texts of ``wanted`` fragments: key, doc, start, text.

    With ``width`` they are divided into fragments of at most so many windows,
    each keyed by the text that all such windows have in common.
    """
    each = wanted.groupBy("doc").agg(F.collect_list(F.struct("key", "place")).alias("fragments"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _text_bytes(batch.column("text"))
            lists = batch.column("fragments")
            found = lists.flatten()
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            key = found.field(0).to_numpy()
            start, windows, anchor = _unpacked(found.field(1).to_numpy())
            for i in range(0, len(row), 4096):
                part = slice(i, i + 4096)
                begin = offsets[row[part]] + start[part]
                texts = [data[b : b + n].tobytes() for b, n in zip(begin.tolist(), (windows[part] + LENGTH - 1).tolist())]
                docs_of = batch.column("doc").take(pa.array(row[part]))
                if width is None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[part]), docs_of, pa.array(start[part].astype(np.int32)), pa.array(texts, pa.binary())], ["key", "doc", "start", "text"]
                    )
                else:
                    yield _divided(key[part], docs_of, start[part], anchor[part], texts, width)

    schema = "key long, doc long, start int, text binary" if width is None else FRAGMENT
    return docs.select("doc", "text").join(each, "doc").mapInArrow(run, schema)


def _hash(*parts: bytes) -> int:
    return int.from_bytes(blake2b(b"".join(parts), digest_size=8).digest(), "little", signed=True)


def _divided(key: np.ndarray, docs: pa.Array, start: np.ndarray, anchor: np.ndarray, texts: list[bytes], width: int) -> pa.RecordBatch:
    keys, contents, rows, places = [], [], [], []
    for i, text in enumerate(texts):
        at, first = int(anchor[i]), 0
        while first < len(text) - LENGTH + 1:
            # Windows are grouped by how far before the anchor they begin.
            group = (at - first) // width
            end = min(at - group * width + 1, len(text) - LENGTH + 1)
            common = text[at - group * width : at + LENGTH - (group + 1) * width + 1]
            keys.append(_hash(int(key[i]).to_bytes(8, "little", signed=True), group.to_bytes(4, "little"), common))
            contents.append(_hash(text[first : end + LENGTH - 1]))
            rows.append(i)
            places.append((int(start[i]) + first, end - first, at - first))
            first = end
    place = _packed(*np.array(places, np.int64).reshape(-1, 3).T)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(contents, pa.int64()), docs.take(pa.array(rows, pa.int64())), pa.array(place)], COLUMNS)


def later_windows(texts: list[bytes]) -> np.ndarray:
    """Places, in the joined ``texts``, of all windows that also begin at an earlier place."""
    # A separator of its own after each text keeps common prefixes within texts.
    n = len(texts)
    lengths = np.array([len(t) for t in texts])
    letters = np.zeros(int(lengths.sum()) + n + 1, np.int64)
    ends = np.cumsum(lengths + 1) - 1
    letters[ends] = np.arange(1, n + 1)
    inside = np.ones(len(letters), bool)
    inside[ends] = inside[-1] = False
    letters[inside] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + n + 1
    order = suffix_array(letters)
    new = common_prefixes(letters, order, int(lengths.max())) < LENGTH
    first = np.minimum.reduceat(order, np.flatnonzero(new))
    later = np.sort(order[order != first[np.cumsum(new) - 1]])
    return later - np.searchsorted(ends, later)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From fragments' texts sorted by key: spans (doc, start, end) covered by windows that occur earlier too."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([("doc", "ascending"), ("start", "ascending")])
        texts = table["text"].to_pylist()
        begins = np.cumsum([0] + [len(t) for t in texts[:-1]])
        later = later_windows(texts)
        text = np.searchsorted(begins, later, "right") - 1
        new = np.ones(len(later), bool)
        new[1:] = (np.diff(later) != 1) | (np.diff(text) != 0)
        runs = np.append(np.flatnonzero(new), len(later))
        first, last = runs[:-1], runs[1:] - 1
        start = table["start"].to_numpy()[text] + later - begins[text]
        return pa.RecordBatch.from_arrays(
            [table["doc"].combine_chunks().take(pa.array(text[first])), pa.array(start[first].astype(np.int32)),
             pa.array((start[last] + LENGTH).astype(np.int32))],
            ["doc", "start", "end"],
        )

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        # Blocks end where the key changes, so that what belongs together stays together.
        row = 0
        key, sizes = batch.column("key").to_numpy(), np.cumsum(np.diff(_text_bytes(batch.column("text"))[1]))
        changes = np.flatnonzero(np.diff(key)) + 1
        if waiting and len(key) and waiting[-1].column("key")[-1].as_py() != key[0]:
            changes = np.append(0, changes)
        size = sum(b.nbytes for b in waiting)
        for change in changes.tolist():
            if size + (sizes[change - 1] if change else 0) - (sizes[row - 1] if row else 0) >= SORTED:
                yield compare(pa.Table.from_batches([*waiting, batch.slice(row, change - row)]))
                waiting, size, row = [], 0, change
        waiting.append(batch.slice(row))
    if sum(b.num_rows for b in waiting):
        yield compare(pa.Table.from_batches(waiting))


def _later_spans(docs: DataFrame) -> DataFrame:
    """Spans (doc, start, end) of (doc, text) that together cover exactly what occurs earlier too."""
    spans = []
    found = fragments(docs)
    for width in (*DIVIDED, None):
        ordered = found.repartitionByRange(*COLUMNS).sortWithinPartitions(*COLUMNS)
        found = stored(ordered.mapInArrow(_copies, f"{FRAGMENT}, copy boolean"), "fragments")
        start = F.shiftright("place", 16).cast("int")
        windows = F.shiftright("place", 8).bitwiseAND(255).cast("int")
        spans.append(found.where("copy").select("doc", start.alias("start"), (start + windows + LENGTH - 1).alias("end")))
        meeting = found.where("not copy")
        crowded = None
        if width is not None:
            crowded = stored(meeting.groupBy("key").count().where(F.col("count") > GATHERED).select("key"), "crowded-anchors")
            if crowded.isEmpty():
                crowded = None
        few = meeting if crowded is None else meeting.join(crowded, "key", "left_anti")
        texts = _cut(docs, few, None).repartition("key").sortWithinPartitions("key")
        spans.append(stored(texts.mapInArrow(_compared, "doc long, start int, end int"), "repeated-spans"))
        if crowded is None:
            break
        found = _cut(docs, meeting.join(crowded, "key", "left_semi"), width)
    return reduce(DataFrame.unionByName, spans)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with a different whole number ``doc`` for each row, in the order of doc_id."""
    if docs.schema["doc_id"].dataType.simpleString() in ("bigint", "int"):
        repeated = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
        if repeated.isEmpty():
            return docs.withColumn("doc", F.col("doc_id").cast("long"))
    ordered = docs.orderBy("doc_id", "text")
    return stored(ordered.withColumn("doc", F.monotonically_increasing_id()), "numbered-documents")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its spans, and the spans as sorted ones that neither touch nor overlap."""
    for batch in batches:
        removed, kept = [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
            data, merged = text.as_py() or b"", []
            if spans.is_valid:
                start, end = (spans.values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                merged = list(zip(start[new].tolist(), end[np.append(new[1:], len(start)) - 1].tolist()))
            edges = [0, *(x for span in merged for x in span), len(data)]
            removed.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(k) + sum(s["end"] - s["start"] for s in r) for k, r in zip(kept, removed)], pa.int64()),
             pa.array(removed, kind), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"],
        )


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Every document without the bytes covered by a string of ``LENGTH`` bytes that also begins earlier.

    Returns doc_id, n_bytes, removed (start and end of each removed run of
    UTF-8 bytes) and kept (the bytes that are left).  Earlier means in a
    document with a smaller doc_id, or further to the front of the same one;
    strings are judged on the texts as given.  Null texts are empty; a null
    doc_id comes before all others, and rows that share a doc_id are different
    documents in the order of their texts.
    """
    docs = _numbered(docs.select("doc_id", "text"))
    spans = _later_spans(docs).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        _kept, f"doc_id {kind}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"
    )
