"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set, so similar texts get fingerprints that differ in
few bits.  Documents whose fingerprints differ in at most two bits are linked,
directly or through others.

To find such pairs without comparing all, a fingerprint is cut into two
32-bit segments.  If two fingerprints differ in at most two bits, one of the
segments differs in at most one.  Each segment is therefore indexed under its
32 variants with one bit blanked out; two segments that differ in at most one
bit share a variant.  An equality join on the variants gives the candidates,
and the whole fingerprints decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import carrying_other_columns
from tillroll.llm.graph import components, stored
from tillroll.llm.words import BLANKS, LOWER, pieces

SEED = 42
MAX_DISTANCE = 2
#: Variants with more fingerprints than this are compared through one-bit neighbours.
PAIRWISE = 64
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased; 0 without words.

    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle.
    """
    data = (text or "").encode("utf-8", "surrogatepass").translate(LOWER)
    joined = b" ".join(b" ".join(part.split()) for _, part in pieces(data, BLANKS) if part.strip(BLANKS))
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.concatenate([gaps, [len(joined)]])
    n = max(1, len(starts) - shingle_words + 1)
    starts, ends = starts[:n], ends[-n:]
    set_bits = np.zeros(64, np.int64)
    for i in range(0, n, _BLOCK):
        spans = zip(starts[i : i + _BLOCK].tolist(), ends[i : i + _BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in spans], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), shingle_words: int = 3) -> DataFrame:
    """``keep`` columns of every row and its ``fingerprint`` as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(np.array(found, np.uint64).view(np.int64))], schema.names
            )

    chosen = docs.select(F.col(text).alias("_text"), *keep)
    schema = chosen.drop("_text").withColumn("fingerprint", F.lit(0).cast("long")).schema
    return chosen.mapInArrow(run, schema)


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints within two bits of each other.

    Variants shared by few fingerprints give every close pair among them.
    Where near-copies crowd one variant, each of its fingerprints is listed
    under itself and its 64 one-bit neighbours instead: two fingerprints
    within two bits share such a neighbour, and all that share one are within
    two bits, so linking each to the smallest loses nothing and the number of
    links stays in proportion to the number of fingerprints.
    """
    low, high = F.expr("fingerprint & 4294967295"), F.expr("shiftrightunsigned(fingerprint, 32)")
    variants = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("blank")).select(
        "fingerprint",
        (
            F.when(F.col("blank") < 32, low).otherwise(high).bitwiseAND(F.expr("~shiftleft(1L, blank % 32)"))
            + F.expr("shiftleft(cast(blank as long), 32)")
        ).alias("variant"),
    )
    sizes = variants.withColumn("n", F.expr("count(*) over (partition by variant)")).where("n > 1")
    shared = stored(sizes, "simhash-variants")

    few = shared.where(F.col("n") <= PAIRWISE).groupBy("variant").agg(F.collect_list("fingerprint").alias("near"))
    pairs = (
        few.select("near", F.explode("near").alias("a"))
        .select("a", F.explode(F.expr(f"filter(near, b -> b < a and bit_count(a ^ b) <= {MAX_DISTANCE})")).alias("b"))
        .distinct()
    )
    crowded = shared.where(F.col("n") > PAIRWISE).select("fingerprint").distinct()
    neighbours = crowded.select(
        "fingerprint", F.explode(F.expr("concat(array(0L), transform(sequence(0, 63), i -> shiftleft(1L, i)))")).alias("flip")
    ).select("fingerprint", F.expr("fingerprint ^ flip").alias("neighbour"))
    stars = (
        neighbours.groupBy("neighbour").agg(F.collect_list("fingerprint").alias("near")).where("size(near) > 1")
        .select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a <> b").distinct()
    )
    return pairs.unionByName(stars)


def simhash_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3) -> DataFrame:
    """Every row's doc_id, text_hash, fingerprint, component and component_id.

    ``component_id`` is the smallest doc_id in the row's group.  Null and empty
    texts have fingerprint zero and are linked like any other; repeated rows
    are returned as often as they come; an empty table gives an empty result.
    A null doc_id never names a group unless the group has no other.
    ``text_hash`` tells rows that share a doc_id apart, and ``component``, the
    smallest fingerprint of the group, groups that no doc_id names.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    rows = stored(fingerprints(named, keep=("doc_id", "text_hash"), shingle_words=shingle_words), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = prints.join(components(close_pairs(prints)).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("component", F.coalesce("component", "fingerprint"))
    groups = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = linked.select("fingerprint", "component").join(groups, "component")
    return rows.join(labels, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


@carrying_other_columns
def keep_one_per_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Of rows with the same doc_id, the text with the smallest hash stays; of
    fully repeated rows one stays.  Columns are those of ``docs``.
    """
    groups = simhash_groups(docs, shingle_words=shingle_words)
    first = groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    )
    copies = groups.groupBy("doc_id", "text_hash").agg(F.count("*").alias("copies"))
    kept = stored(
        first.select("first.doc_id", "first.text_hash").join(
            copies.withColumnsRenamed({"doc_id": "id", "text_hash": "hash"}),
            F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")),
        ).select("id", "hash", "copies"),
        "kept-documents",
    )
    same = F.xxhash64(docs["text"]).eqNullSafe(F.col("hash")) & docs["doc_id"].eqNullSafe(F.col("id"))
    single = docs.join(kept.where("copies = 1"), same, "left_semi")
    repeated = docs.join(kept.where("copies > 1"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated)
