"""SimHash fingerprints and groups against a plain pairwise version."""

import random

import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import DOCS, ODD_TEXTS, documents, words
from tillroll.llm import simhash


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    found = [w for w in lowered.split(" ") if w]
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=2):
    """The smallest position each can reach, by comparing all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if group[j] < group[i] and (a ^ b).bit_count() <= distance:
                    group[i], changed = group[j], True
    return group


def test_fingerprints_of_odd_texts():
    for text in ODD_TEXTS:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_groups_match_pairwise_comparison(spark):
    texts = [words(i, 60) for i in range(40)]
    texts += [t.replace(" ", "  ", 3) for t in texts[:10]] + [t + " end" for t in texts[5:25]] + ODD_TEXTS
    expected = [plain_fingerprint(t) for t in texts]
    rows = simhash.simhash_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == dict(enumerate(expected))
    assert [r.component_id for r in sorted(rows)] == plain_groups(expected)


def test_crowded_fingerprints_keep_every_group(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {centre ^ (1 << a) ^ (1 << b) for a in range(0, 64, 2) for b in range(0, 64, 5)}
    prints |= {rng.getrandbits(64) for _ in range(50)}
    near = [centre ^ 0b111 << 20 ^ 1 << i for i in range(40, 60)]
    values = sorted(prints | set(near))
    table = spark.createDataFrame([((v ^ 1 << 63) - (1 << 63),) for v in values], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.close_pairs(table).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    reach = {v: v for v in values}

    def top(v):
        while reach[v] != v:
            v = reach[v]
        return v

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        reach[b] = a
    assert [values.index(top(v)) for v in values] == plain_groups(values)


def test_one_document_of_each_group_stays(spark):
    text = words(1, 80)
    docs = documents(spark, [text, text.upper(), words(2, 80), text, None, ""]).withColumn("fingerprint", F.lit("own column"))
    kept = simhash.keep_one_per_group(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d", None, None, None), (None, "e f g h i", None, None, None)], DOCS)
    assert simhash.keep_one_per_group(docs).count() == 2
    assert simhash.simhash_groups(docs.limit(0)).count() == 0
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0
