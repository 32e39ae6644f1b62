"""Passages that documents share."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, words
from tillroll.llm import passages
from tillroll.llm.graph import stored


def test_compact_windows_equal_their_definition():
    rng = np.random.default_rng(2)
    for shortest in (1, 3, 10):
        for _ in range(50):
            hashes = rng.permutation(np.arange(1, 61)).astype(np.uint32)
            hashes[rng.integers(0, 60, 3)] = 0
            expected = set()
            for i in np.flatnonzero(hashes):
                first, end = i, i + 1
                while first and hashes[first - 1] > hashes[i]:
                    first -= 1
                while end < 60 and hashes[end] > hashes[i]:
                    end += 1
                if end - first >= shortest:
                    expected.add((first, i, end))
            assert set(zip(*(x.tolist() for x in passages.compact_windows(hashes, shortest)))) == expected


def numbers(*ranges):
    return np.concatenate([np.arange(*r) for r in ranges]).astype(np.uint64)


def test_stretches_are_joined_before_their_length_counts():
    # Six words in the middle of a hundred differ.
    own, source = numbers((1000, 1020), (0, 100), (1020, 1040)), numbers((2000, 2030), (0, 47), (3000, 3006), (53, 100), (2030, 2050))
    assert [(f, e, round(s, 2)) for f, e, s in passages.common_passages(own, source)] == [(20, 120, 0.81)]


def test_a_line_that_also_stands_elsewhere_does_not_widen_the_counterpart():
    passage = numbers((0, 30), (500, 501), (31, 60))
    source = numbers((0, 8), (2000, 2200), (0, 60), (2200, 2300), (50, 60))
    assert [(f, e) for f, e, _ in passages.common_passages(passage, source)] == [(0, 60)]


def test_a_phrase_from_elsewhere_does_not_divide_a_passage():
    own = numbers((0, 45), (700, 706), (45, 90))
    source = numbers((0, 90), (2000, 2200), (700, 706))
    assert [(f, e) for f, e, _ in passages.common_passages(own, source)] == [(0, 96)]


def test_texts_of_repeated_lines_are_common_as_a_whole():
    text = numbers(*[(0, 12)] * 10)
    assert list(passages.common_passages(text, text)) == [(0, 120, 1.0)]


def spans(spark, texts):
    found = passages.repeated_passages(documents(spark, texts)).collect()
    return {(r.doc_id, r.source_id): texts[r.doc_id].encode()[r.start : r.end].decode() for r in found}


def test_shared_passages_are_found(spark):
    shared, other = words(1, 60), words(2, 55)
    near = shared.split()
    near[30] = "changed"
    texts = [f"{words(i, 80)} {{}} {words(100 + i, 40)}" for i in range(8)]
    filled = [t.format(p) for t, p in zip(texts, [shared, shared.upper(), other, " ".join(near), words(303, 60), other, words(1, 40), shared])]
    found = spans(spark, filled)
    assert found[1, 0] == shared.upper() and found[7, 0] == shared and found[5, 2] == other
    assert found[3, 0] == " ".join(near)
    assert {d for d, _ in found} == {1, 3, 5, 7}


def test_a_passage_stays_in_its_first_document_only(spark):
    shared = words(1, 70)
    texts = [f"{words(50 + i, 30)} {shared}" for i in range(30)] + [shared, "short", *ODD_TEXTS[:-4]]
    docs = documents(spark, texts).withColumn("cut", F.lit("own column"))
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert set(rows) == set(range(len(texts))) - {30}
    assert rows[0].text == texts[0]
    assert all(rows[i].text.strip() == words(50 + i, 30) and rows[i].n_chars == len(rows[i].text) for i in range(1, 30))
    assert all(rows[i].text == texts[i] for i in range(31, len(texts)))


def test_repeated_ids_and_empty_table(spark):
    text = words(1, 80)
    docs = documents(spark, [text])
    assert passages.remove_repeated_passages(docs.unionByName(docs)).count() == 2
    assert passages.repeated_passages(docs.limit(0)).count() == 0
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert passages.remove_repeated_passages(unnamed.unionByName(docs)).count() == 2


def test_wide_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    found = [r.rows for r in stored(spark.range(100).coalesce(1).mapInArrow(sizes, "rows long"), "batch-sizes", 7).collect()]
    assert sum(found) == 100 and max(found) == 7


def test_passages_with_frequent_phrases_are_found(spark):
    # Every passage is shared by two documents; most of it also stands in many others.
    phrases = {30: 40, 40: 120}
    texts, wanted = [], {}
    for n, (length, holders) in enumerate(phrases.items()):
        for k in range(12):
            seed = 10_000 * (n + 1) + 100 * k
            phrase = words(seed, length)
            before = (60 - length) * k // 11
            passage = " ".join(x for x in (words(seed + 1, before), phrase, words(seed + 2, 60 - length - before)) if x)
            own = [f"{words(seed * 1000 + i, 20)} {phrase} {words(seed * 1000 + 500 + i, 20)}" for i in range(holders)]
            for at in (holders // 3, 2 * holders // 3):
                own.insert(at, f"{words(seed * 1000 + 900 + at, 30)} {passage} {words(seed * 1000 + 950 + at, 30)}")
            wanted[len(texts) + 2 * holders // 3] = passage
            texts += own
    docs = documents(spark, texts)
    results = []
    for partitions in (3, 50):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = passages.repeated_passages(docs).collect()
        results.append(sorted((r.doc_id, r.first_word, r.end_word, r.source_id) for r in found))
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1]
    covered = [any(d == doc and " ".join(texts[d].split()[f:e]).find(passage) >= 0 for d, f, e, _ in results[0]) for doc, passage in wanted.items()]
    assert sum(covered) >= 0.98 * len(covered)


def test_a_passage_is_found_however_many_documents_share_most_of_it(spark):
    # All documents have a phrase of 48 words; only pairs of them, neither first nor next to each other, share 52 words.
    phrase = words(1, 48)
    texts = [f"{words(100 + i, 30)} {phrase} {words(500 + i, 30)}" for i in range(60)]
    wanted = {}
    for k, (source, doc) in enumerate([(10, 50), (15, 45), (20, 40), (25, 35), (5, 55)]):
        before, after = words(900 + k, k), words(950 + k, 4 - k)
        passage = " ".join(x for x in (before, phrase, after) if x)
        for at in (source, doc):
            texts[at] = f"{words(100 + at, 30)} {passage} {words(500 + at, 30)}"
        wanted[doc, source] = passage
    assert spans(spark, texts) == wanted
