"""Passages that several documents share, exactly or nearly.

Every stretch of a text has a min-hash per hash function: the smallest hash
among its word shingles.  All stretches with the same smallest shingle form one
compact window, given by how far that shingle stays the smallest to either
side; a Cartesian tree over the hashes yields the windows, of which a text has
only about two per shortest passage.  Two documents that share a passage share
windows' signatures.  Where windows of enough hash functions overlap, the two
texts are compared.

The smallest shingle may lie in a phrase that many other documents have.  So
windows get further signatures, made of that shingle and most of a shortest
passage around it, which only documents with the same passage share.

A window is first compared with two of the documents that share its signature.
That settles most copies.  Where a text is still not known to be repeated, it is
compared with all earlier documents that have the same run of words there; a
passage that is similar enough always has such a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import carrying_other_columns
from tillroll.llm.graph import stored
from tillroll.llm.spans import cut_spans, merge_spans
from tillroll.llm.words import blocks, hash_words, mix, sliding

SHINGLE = 5
SIMILARITY = 0.8
#: The shortest passage, in words.
SHORTEST = 50
HASHES = 3
#: Hash functions whose windows must overlap before texts are compared.
AGREEING = 2
#: Number of the signatures with surroundings; one of them is enough.
SURROUNDED = HASHES
#: Places of the smallest shingle within a passage that share one such signature.
CELL = 12
LEAST = SHORTEST - SHINGLE + 1
#: Shingles in a row that a passage and its counterpart have in common at least.  The shortest passage can have one
#: changed word, which leaves 41 of its 46 shingles in two runs; longer ones with more changes have longer runs.
RUN = 21
#: Places of the smallest shingle within a run that share one signature, and the shingles that it is made of.
RUN_CELL = 11
RUN_CORE = RUN - RUN_CELL + 1
#: Pairs of documents compared at a time; each brings two whole texts.
PAIR_ROWS = 500
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash for every run of ``SHINGLE`` words."""
    n = max(0, len(words) - SHINGLE + 1)
    found = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        found = found * _FACTOR + words[i : i + n]
    return mix(found)


def compact_windows(hashes: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First, smallest and end position of all compact windows of at least ``shortest`` hashes.

    Zeros separate texts.  Only a hash that is the smallest of some stretch of
    ``shortest`` has such a window, and so have its nearest smaller hashes, so
    the tree is built over those few alone.
    """
    if len(hashes) < shortest:
        return (np.empty(0, np.int64),) * 3
    lowest = sliding(np.minimum, hashes, shortest)
    pad = np.zeros(shortest - 1, hashes.dtype)
    widest = sliding(np.maximum, np.concatenate([pad, lowest, pad]), shortest)
    nodes = np.flatnonzero((widest == hashes) | (hashes == 0))
    values, places = hashes[nodes].tolist(), nodes.tolist()
    first, end = [0] * len(places), [len(hashes)] * len(places)
    path: list[int] = []
    for i, value in enumerate(values):
        while path and values[path[-1]] > value:
            end[path.pop()] = places[i]
        if path:
            first[i] = places[path[-1]] + 1
        path.append(i)
    first, end = np.array(first), np.array(end)
    real = (hashes[nodes] > 0) & (end - first >= shortest)
    return first[real], nodes[real], end[real]


def surrounded(hashes: np.ndarray, windows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Signatures that include a window's surroundings: the signatures, and the window each belongs to.

    Of all shortest passages in a window that have the smallest shingle at
    about the same place, what they have in common is hashed.
    """
    first, smallest, end = windows
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=sums[1:])
    lowest, highest = np.maximum(0, smallest + LEAST - end), np.minimum(LEAST - 1, smallest - first)
    found = []
    for place in range(0, LEAST, CELL):
        own = np.flatnonzero((lowest < place + CELL) & (highest >= place))
        start = smallest[own] - place
        found.append((mix(sums[start + LEAST - CELL + 1] - sums[start] + np.uint64(place + 1)), own))
    return tuple(np.concatenate(x) for x in zip(*found))


def _packed(hash_function: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 33 | end.astype(np.int64) << 3 | hash_function


def _rows(signature: np.ndarray, docs: pa.Array, place: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), docs, pa.array(place)], ["signature", "doc_id", "place"])


def signatures(docs: DataFrame) -> DataFrame:
    """Compact windows of whole texts: signature, doc_id, and packed hash function, first and end shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for start, _, data, begins in blocks(batch.column(1).to_pylist(), 4 << 20):
                words, at, _ = hash_words(data)
                if len(words) < SHORTEST:
                    continue
                found = shingles(words)
                owner = np.searchsorted(begins, at, "right") - 1
                across = owner[: len(found)] != owner[SHINGLE - 1 :]
                text_begins = np.searchsorted(owner, np.arange(len(begins)))
                for j in range(HASHES):
                    ranked = mix(found + np.uint64(j + 1))
                    order = (ranked >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
                    order[across] = 0
                    windows = compact_windows(order, LEAST)
                    first, smallest, end = windows
                    own = owner[smallest]
                    place = _packed(j, first - text_begins[own], end - text_begins[own])
                    yield _rows(ranked[smallest], ids.take(pa.array(own + start)), place)
                    if j == 0:
                        signature, of = surrounded(found, windows)
                        yield _rows(signature, ids.take(pa.array(own[of] + start)), _packed(SURROUNDED, (first - text_begins[own])[of], (end - text_begins[own])[of]))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        run, f"signature long, doc_id {kind}, place long"
    )


#: Kinds of rows about windows: a pair of documents; a window that lacks its signature's first holder, or also the
#: nearest one before it, because they may be in an earlier task; and what one task has of a signature.
PAIR, NO_FIRST, NO_EARLIER, REACH = range(4)


def _earlier_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From windows sorted by signature and doc_id: each with the first and the nearest smaller doc_id of its signature.

    The task's first signature may have begun in another task; ``_joined_up`` completes it.
    """

    def rows(kind: int, signature: np.ndarray | None, doc: np.ndarray, source: np.ndarray | None, place: np.ndarray | None) -> pa.RecordBatch:
        n = len(doc)
        columns = [pa.nulls(n, pa.int64()) if c is None else pa.array(c) for c in (signature, doc, source, place)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(n, kind, np.int8))], ["signature", "doc_id", "source_id", "place", "kind"])

    # The last window, the one before it of another document, and the first of its signature.
    kept = [np.empty(0, np.int64)] * 2
    leading = low = high = None
    for batch in batches:
        if not batch.num_rows:
            continue
        signature, doc = (np.concatenate([k, batch.column(c).to_numpy()]) for k, c in zip(kept, ("signature", "doc_id")))
        place = np.concatenate([np.zeros(len(kept[0]), np.int64), batch.column("place").to_numpy()])
        skip, at = len(kept[0]), np.arange(len(doc))
        if leading is None:
            leading, low = signature[0], doc[0]
        unsure = signature == leading
        if unsure.any():
            high = doc[unsure][-1]
        new = np.concatenate([[True], np.diff(signature) != 0])
        first = np.maximum.accumulate(np.where(new, at, 0))
        new[1:] |= np.diff(doc) != 0
        before = np.maximum(np.maximum.accumulate(np.where(new, at, 0)) - 1, first)
        for source in (before, np.where((doc[first] != doc[before]) & ~unsure, first, at)):
            found = np.flatnonzero((doc[source] != doc) & (at >= skip))
            yield rows(PAIR, None, doc[found], doc[source[found]], place[found])
        unsure &= at >= skip
        for kind, which in ((NO_FIRST, unsure & (doc != low)), (NO_EARLIER, unsure & (doc == low))):
            yield rows(kind, signature[which], doc[which], None, place[which])
        last = np.unique([first[-1], before[-1], len(doc) - 1])
        kept = [signature[last], doc[last]]
    if leading is not None:
        yield rows(REACH, np.array([leading]), np.array([low]), np.array([high]), None)
        if kept[0][-1] != leading:
            yield rows(REACH, kept[0][-1:], kept[1][:1], kept[1][-1:], None)


def _joined_up(found: DataFrame) -> DataFrame:
    """All pairs (doc_id, source_id, place), with those of signatures that several tasks share."""
    reach = found.where(F.col("kind") == REACH).groupBy("signature").agg(
        F.min("doc_id").alias("first"), F.collect_list("source_id").alias("last")
    )
    nearest = F.when(F.col("kind") == NO_EARLIER, F.array_max(F.filter("last", lambda doc: doc < F.col("doc_id"))))
    sources = F.when(F.col("kind") == PAIR, F.array("source_id")).otherwise(F.array_distinct(F.array("first", nearest)))
    # Each task has told the reach of two signatures at most, so their table is small enough to send to all.
    completed = found.where(F.col("kind") != REACH).join(F.broadcast(reach), "signature", "left")
    return completed.select("doc_id", F.explode(sources).alias("source_id"), "place").where("source_id < doc_id")


def _aligned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` of the hashes that ``b`` has too, and the place of each in ``b``.

    A hash that ``b`` has several times is placed in line with the nearest one
    that it has once; failing that, the n-th in ``a`` goes with the n-th in ``b``.
    """
    order = np.argsort(b, kind="stable")
    ranked = b[order]
    low = np.searchsorted(ranked, a, "left")
    count = np.searchsorted(ranked, a, "right") - low
    matched = np.flatnonzero(count)
    low, count, a = low[matched], count[matched], a[matched]
    at = np.arange(len(a))
    by_hash = np.argsort(a, kind="stable")
    nth = np.empty_like(at)
    nth[by_hash] = at - np.searchsorted(a[by_hash], a[by_hash], "left")
    place = order[low + np.minimum(nth, count - 1)] if len(a) else at
    sure = count == 1
    if sure.all() or not sure.any():
        return matched, place
    before = np.maximum.accumulate(np.where(sure, at, -1))
    after = np.minimum.accumulate(np.where(sure, at, len(at))[::-1])[::-1]
    for near, there in ((before, before >= 0), (after, after < len(at))):
        near = np.where(there, near, 0)
        guess = place[near] + matched - matched[near]
        fits = ~sure & there & (guess >= 0) & (guess < len(b))
        fits[fits] = b[guess[fits]] == a[fits]
        place = np.where(fits, guess, place)
        sure = sure | fits
    return matched, place


def common_passages(own: np.ndarray, source: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """First and end word of the passages of ``own`` that ``source`` has too, with their similarity.

    Both are word hashes.  Stretches that match word for word are joined to the
    longest passages whose shingles and those of their counterpart are similar
    enough; only these must have the shortest length.  An unbroken stretch of
    that length counts by itself even if its parts are scattered in ``source``.
    """
    matched, place = _aligned(shingles(own), shingles(source))
    if len(matched) < SIMILARITY * LEAST:
        return
    cuts = np.flatnonzero((np.diff(matched) != 1) | (np.diff(place) != 1)) + 1
    begin, end = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(matched)]])
    first, last = matched[begin], matched[end - 1] + 1
    low, high = place[begin], place[end - 1] + 1
    # A stretch that stands far away, while those around it are in line with each other, is no part of the counterpart.
    shift = np.abs(np.diff(low - first)) > SHORTEST
    astray = np.zeros(len(first), bool)
    astray[1:-1] = shift[:-1] & shift[1:] & (np.abs((low - first)[2:] - (low - first)[:-2]) <= SHORTEST)
    first, last, low, high = (x[~astray] for x in (first, last, low, high))
    end = np.cumsum(last - first)
    begin = end - (last - first)
    # The last stretch up to which enough of a passage that begins with each stretch can match.
    surplus = np.maximum.accumulate((end - SIMILARITY * last)[::-1])[::-1]
    reach = np.searchsorted(-surplus, SIMILARITY * first - begin + 1e-6, "right")
    done, covered = 0, []
    for i in np.flatnonzero(last[reach - 1] - first >= LEAST).tolist():
        if i < done:
            continue
        to = slice(i, int(reach[i]))
        here = last[to] - first[i]
        there = np.maximum.accumulate(high[to]) - np.minimum.accumulate(low[to])
        both = np.minimum(end[to] - begin[i], there)
        similarity = both / (here + there - both)
        enough = np.flatnonzero((similarity >= SIMILARITY) & (here >= LEAST))
        if len(enough):
            done = i + int(enough[-1]) + 1
            covered.append((int(first[i]), int(last[done - 1])))
            yield covered[-1][0], covered[-1][1] + SHINGLE - 1, float(similarity[enough[-1]])
    for run in np.split(matched, np.flatnonzero(np.diff(matched) > 1) + 1):
        if len(run) >= LEAST and not any(f <= run[0] and run[-1] < e for f, e in covered):
            yield int(run[0]), int(run[-1]) + SHINGLE, 1.0


def _agreeing(places: np.ndarray) -> bool:
    """Whether windows of enough hash functions overlap anywhere, or one agrees with its surroundings."""
    hash_function = places & 7
    if (hash_function == SURROUNDED).any():
        return True
    events = sorted([(p >> 33, 1, p & 7) for p in places.tolist()] + [(p >> 3 & (1 << 30) - 1, 0, p & 7) for p in places.tolist()])
    inside = [0] * HASHES
    for _, opens, j in events:
        inside[j] += 1 if opens else -1
        if opens and sum(n > 0 for n in inside) >= AGREEING:
            return True
    return False


def run_signatures(docs: DataFrame) -> DataFrame:
    """Signatures of runs of words: signature, doc_id, first word.  Texts with ``RUN`` shingles in common share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for start, _, data, begins in blocks(batch.column(1).to_pylist(), 4 << 20):
                words, at, _ = hash_words(data)
                if len(words) < SHORTEST:
                    continue
                found = shingles(words)
                owner = np.searchsorted(begins, at, "right") - 1
                text_begins = np.searchsorted(owner, np.arange(len(begins)))
                order = (mix(found) >> np.uint64(32)).astype(np.uint32)
                pad = np.zeros(RUN - 1, order.dtype)
                lowest = np.concatenate([pad, sliding(np.minimum, order, RUN), pad])
                smallest = np.flatnonzero(sliding(np.maximum, lowest, RUN) == order)
                sums = np.zeros(len(found) + 1, np.uint64)
                np.cumsum(found, out=sums[1:])
                for place in range(0, RUN, RUN_CELL):
                    first = smallest - place
                    first = first[(first >= 0) & (first + RUN_CORE <= len(found))]
                    first = first[owner[first] == owner[first + RUN_CORE + SHINGLE - 2]]
                    signature = mix(sums[first + RUN_CORE] - sums[first] + np.uint64(place + 1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signature.view(np.int64)), ids.take(pa.array(owner[first] + start)), pa.array((first - text_begins[owner[first]]).astype(np.int32))],
                        ["signature", "doc_id", "first"],
                    )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, f"signature long, doc_id {kind}, first int")


def _unsettled_pairs(docs: DataFrame, found: DataFrame) -> DataFrame:
    """All pairs (doc_id, source_id) with a common run of words that no passage in ``found`` explains.

    A run inside a passage found in a document is known to be repeated there.  As
    a source, a document stands back only where it is a word-for-word copy of
    an earlier one, which is compared in its place.
    """
    holders = Window.partitionBy("signature")
    runs = run_signatures(docs).select("*", F.min("doc_id").over(holders).alias("low"), F.max("doc_id").over(holders).alias("high"))
    runs = stored(runs.where("low < high").drop("low", "high"), "passage-runs")
    known = found.groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "end_word", (F.col("similarity") == 1).alias("copy"))).alias("known"))

    def inside(span: Column) -> Column:
        return (span["first_word"] <= F.col("first")) & (span["end_word"] >= F.col("first") + RUN_CORE + SHINGLE - 1)

    settled = F.coalesce(F.exists("known", inside), F.lit(False))
    copied = F.coalesce(F.exists("known", lambda span: span["copy"] & inside(span)), F.lit(False))
    places = runs.join(known, "doc_id", "left").select("signature", "doc_id", (~settled).alias("open"), (~copied).alias("own"))
    places = stored(places.where("own").groupBy("signature", "doc_id").agg(F.max("open").alias("open")), "passage-places")
    sources = places.select("signature", F.col("doc_id").alias("source_id"))
    # Both sides grow with the documents, so neither is sent to all tasks.
    pairs = places.where("open").join(sources.hint("merge"), "signature").where("source_id < doc_id").select("doc_id", "source_id").distinct()
    return pairs.join(found.select("doc_id", "source_id").distinct(), ["doc_id", "source_id"], "left_anti")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least ``SHORTEST`` words that an earlier document has too.

    One row per passage and earlier document: doc_id, first_word, end_word,
    source_id, similarity, and the passage's UTF-8 bytes (start, end) in the
    text with hash text_hash.  "Earlier" is by doc_id, so a passage's first
    holder has no row for it, and removing all rows' passages keeps one copy.
    For each of its signatures, a window is compared with the first document
    that holds it and with the nearest one before it, so near-copies of
    near-copies are found too.  What these do not explain is compared with all
    other earlier documents that have the same run of words, except where those
    are copies themselves.  So the work follows the number of different texts
    around a run, not that of copies.  Windows are dealt out by signature and
    doc_id together, so a signature that very many documents hold is spread
    over tasks; what is found does not depend on how many there are.

    Null, empty and short texts and rows without doc_id have no passages;
    rows that share a doc_id are one document and are not compared with each
    other.
    """
    ordered = signatures(docs).repartitionByRange("signature", "doc_id").sortWithinPartitions("signature", "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(ordered.mapInArrow(_earlier_holders, f"signature long, doc_id {kind}, source_id {kind}, place long, kind byte"), "passage-windows")
    hash_functions = F.array_distinct(F.transform("windows", lambda place: place.bitwiseAND(7)))
    pairs = (
        _joined_up(found).groupBy("doc_id", "source_id").agg(F.collect_set("place").alias("windows"))
        .where((F.size(hash_functions) >= AGREEING) | F.array_contains(hash_functions, F.lit(SURROUNDED).cast("long")))
    )
    found = _compared(docs, stored(pairs, "passage-candidates"))
    others = _unsettled_pairs(docs, found).withColumn("windows", F.lit(None).cast("array<long>"))
    return found.unionByName(_compared(docs, stored(others, "passage-candidates")))


def _compared(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The passages that the documents of each pair (doc_id, source_id, windows) share.

    Pairs whose windows do not agree are left out; those without windows are all compared.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = pairs.select(F.explode(F.array("doc_id", "source_id")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    both = pairs.join(texts, "doc_id").join(
        texts.select(F.col("doc_id").alias("source_id"), F.col("text").alias("source_text")), "source_id"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, windows in enumerate(batch.column("windows")):
                if windows.is_valid and not _agreeing(windows.values.to_numpy()):
                    continue
                own, source = (hash_words((batch.column(c)[i].as_py() or "").encode("utf-8", "surrogatepass")) for c in ("text", "source_text"))
                for first, end, similarity in common_passages(own[0], source[0]):
                    rows.append((i, first, end, similarity, int(own[1][first]), int(own[2][end - 1])))
            i, first, end, similarity, start, stop = (list(x) for x in zip(*rows)) if rows else ([],) * 6
            taken = pa.array(i, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(taken), pa.array(first, pa.int32()), pa.array(end, pa.int32()), batch.column("source_id").take(taken),
                 pa.array(similarity, pa.float64()), batch.column("text_hash").take(taken), pa.array(start, pa.int32()), pa.array(stop, pa.int32())],
                ["doc_id", "first_word", "end_word", "source_id", "similarity", "text_hash", "start", "end"],
            )

    compared = both.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        run, f"doc_id {kind}, first_word int, end_word int, source_id {kind}, similarity double, text_hash long, start int, end int"
    )
    return stored(compared, "repeated-passages", PAIR_ROWS)


@carrying_other_columns
def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage left only in the first document that has it.

    ``n_chars`` follows the text; a document that consisted of such passages
    alone is dropped; all others, and all columns, stay.
    """
    found = repeated_passages(docs).select("doc_id", "text_hash", "start", "end")
    cut = merge_spans(found, ["doc_id", "text_hash"]).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "cut")
    marked = docs.join(cut, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    return cut_spans(marked, docs.columns)
