"""Language identification with bit-sliced Bloom filters of letter sequences.

Every language has a Bloom filter of the byte sequences that are typical of
it.  The filters are stored side by side: a table holds, per slot, a bit for
each of up to 64 languages, so one look-up with a logical AND over the hash functions gives
all languages that contain a sequence.  A text's languages are scored by how
many of its sequences each contains, less those expected from the filters'
false positives.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import carrying_other_columns
from tillroll.llm.words import NOT_ALPHANUMERIC

#: Bytes per sequence.
LENGTH = 5
#: Labelled texts per language, about, that the filters are fitted on; all are used when there are fewer.
TEXTS_PER_LANGUAGE = 3000
#: A language contains a sequence that it uses at least this share as often as any language does.
TYPICAL = 0.35
#: A sequence has to be seen once, and once more for each so many sequences of its language, up to ``SEEN`` times.
SEEN = 3
SEQUENCES_PER_SIGHTING = 200_000
#: Sequences added to every language's number, so that a few texts do not make rare sequences look frequent.
SMOOTHING = 50_000
SLOT_BITS = 20
HASHES = 2
#: Languages per table.
WORD_BITS = 64
#: Odd multipliers that pick each hash function's slot: golden ratio and square root of two as 64-bit fractions.
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0x6A09E667F3BCC909], np.uint64)
_CLEAN = bytes(32 if b in NOT_ALPHANUMERIC + b"0123456789" else b for b in range(256))


def sequences(text: str) -> np.ndarray:
    """All byte sequences of a text's lower-cased letters, words set apart by one space."""
    data = b" " + b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_CLEAN).split()) + b" "
    letters = np.frombuffer(data, np.uint8)
    n = len(letters) - LENGTH + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    found = np.zeros(n, np.uint64)
    for i in range(LENGTH):
        found |= letters[i : i + n].astype(np.uint64) << np.uint64(8 * i)
    return found


@dataclass
class LanguageFilters:
    languages: list[str]
    #: One row of slots for every ``WORD_BITS`` languages.
    slots: np.ndarray

    @classmethod
    def of(cls, languages: list[str], grams: np.ndarray, members: np.ndarray) -> LanguageFilters:
        """``members`` has the bit mask of the languages that contain each of ``grams``, in a row for every ``WORD_BITS`` languages."""
        members = np.atleast_2d(members)
        kind = next((t for t in (np.uint8, np.uint16, np.uint32) if len(languages) <= 8 * t().itemsize), np.uint64)
        slots = np.zeros((len(members), 1 << SLOT_BITS), kind)
        for m in _MULTIPLIERS[:HASHES]:
            for row, own in zip(slots, members):
                np.bitwise_or.at(row, (grams * m) >> np.uint64(64 - SLOT_BITS), own.astype(kind))
        return cls(languages, slots)

    def false_rates(self) -> np.ndarray:
        kind = self.slots.dtype.type
        places = (divmod(i, WORD_BITS) for i in range(len(self.languages)))
        return np.array([np.mean(self.slots[row] >> kind(bit) & kind(1)) for row, bit in places]) ** HASHES

    def predict(self, text: str | None, false_rates: np.ndarray) -> tuple[str, float]:
        """The best language and its share of all languages' corrected hits; ``und`` without a letter."""
        if not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        hits = np.zeros(len(self.languages), np.int64)
        total = 0
        for i in range(0, len(text), 1 << 20):
            grams = sequences(text[i : i + (1 << 20)])
            total += len(grams)
            at = [(grams * m) >> np.uint64(64 - SLOT_BITS) for m in _MULTIPLIERS[:HASHES]]
            for row, slots in enumerate(self.slots):
                found = np.bitwise_and.reduce([slots[a] for a in at])
                for b in range(row * WORD_BITS, min(len(hits), (row + 1) * WORD_BITS)):
                    hits[b] += np.count_nonzero(found & found.dtype.type(1 << b % WORD_BITS))
        corrected = np.maximum(0, (hits - total * false_rates) / (1 - false_rates))
        best = int(np.argmax(corrected))
        return self.languages[best], float(corrected[best] / max(corrected.sum(), 1e-9)) if corrected[best] else 0.0


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> LanguageFilters:
    """Filters learned from labelled texts.

    Fitted on about ``TEXTS_PER_LANGUAGE`` texts of each language, chosen by a
    hash of their id and text; their sequences are counted on the workers.
    Rows without text or language are left out.  Languages are listed from the
    most to the least frequent, which also settles ties.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(doc_id).alias("id")).where(
        "text is not null and lang is not null"
    )
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not sizes:
        return LanguageFilters(["und"], np.zeros((1, 1 << SLOT_BITS), np.uint8))
    shares = labelled.sparkSession.createDataFrame(
        [(r["lang"], min(1.0, TEXTS_PER_LANGUAGE / r["count"])) for r in sizes], "lang string, share double"
    )
    chosen = rows.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    )
    numbers = {r["lang"]: i for i, r in enumerate(sizes)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list] = {}
            for t, name in zip(batch.column(0), batch.column(1).to_pylist()):
                texts.setdefault(name, []).append(t)
            for name, own in texts.items():
                for i in range(0, len(own), 500):
                    grams, n = np.unique(np.concatenate([sequences(t.as_py()) for t in own[i : i + 500]]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(n), numbers[name], np.int32)), pa.array(grams.view(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"],
                    )

    counted = chosen.select("text", "lang").mapInArrow(count, "lang int, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    often = F.least(F.lit(SEEN), 1 + F.floor(F.col("total") / SEQUENCES_PER_SIGHTING))
    found = counted.join(F.broadcast(totals), "lang").where(F.col("n") >= often).toPandas()
    found["rate"] = found.n / (found.total + SMOOTHING)
    typical = found[found.rate >= TYPICAL * found.groupby("gram").rate.transform("max")]
    grams, at = np.unique(typical.gram.to_numpy(np.int64).view(np.uint64), return_inverse=True)
    row, bit = np.divmod(typical.lang.to_numpy(np.int64), WORD_BITS)
    members = np.zeros((-(-len(numbers) // WORD_BITS), len(grams)), np.uint64)
    np.bitwise_or.at(members, (row, at), np.uint64(1) << bit.astype(np.uint64))
    return LanguageFilters.of(list(numbers), grams, members)


def predict_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), read from the whole text alone.

    Null texts and texts without a letter get ``und`` and score 0.
    """
    base = docs.drop("lang_pred", "score")
    schema = base.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    at = base.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rates = filters.false_rates()
        for batch in batches:
            found = [filters.predict(t.as_py(), rates) for t in batch.column(at)]
            names, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, names, scores], schema.names)

    return base.mapInArrow(run, schema)


@carrying_other_columns
def keep_languages(docs: DataFrame, languages: Collection[str] | None = None) -> DataFrame:
    """``docs`` whose text is in one of ``languages`` (by default any), with ``lang`` filled in where it was null.

    The language is always the predicted one; given labels only serve to learn
    from and stay as they are.  Texts without a letter have no language and
    go.  If there were no labels to learn languages from, all texts with
    letters stay.
    """
    filters = fit_languages(docs)
    found = predict_languages(docs, filters)
    learned = filters.languages != ["und"]
    if not learned:
        return found.where(F.col("text").rlike(r"\p{L}")).select(*docs.columns)
    wanted = F.col("lang_pred") != "und"
    if languages is not None:
        wanted &= F.col("lang_pred").isin(*languages)
    return found.where(wanted).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)
