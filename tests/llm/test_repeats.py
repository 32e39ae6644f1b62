"""Repeated byte strings against a search of all windows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, words
from tillroll.llm import jobs, repeats


def plain(texts, length=100):
    """Removed bytes and what is kept of each text, from a table of all windows seen so far."""
    seen, result = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\x01" * length
            seen.add(window)
        spans = [i for i in range(len(data)) if gone[i] and not (i and gone[i - 1])]
        result.append((len(data), sum(gone), len(spans), bytes(b for b, g in zip(data, gone) if not g)))
    return result


def mixed_texts(seed, count):
    """Texts put together from shared and own pieces, with copies, repeated lines and a line that most have."""
    rng = random.Random(seed)
    shared = [words(1000 + i, rng.randint(5, 60)) for i in range(10)]
    line = "this line stands in most of the texts and is longer than all of the windows that are compared by the search, " * 2
    texts = []
    for i in range(count):
        parts = [rng.choice([rng.choice(shared), words(i * 10 + j, rng.randint(1, 30)), line]) for j in range(rng.randint(1, 6))]
        texts.append("é ".join(parts))
    return texts + rng.choices(texts, k=count // 3)


def check(spark, texts):
    found = {r.doc_id: r for r in repeats.remove_repeated_bytes(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, (n_bytes, n_removed, n_spans, kept) in enumerate(plain(texts)):
        r = found[i]
        assert (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed)) == (n_bytes, n_removed, n_spans), i
        assert bytes(r.kept) == kept


@pytest.mark.parametrize("gathered", [4096, 3])
def test_equals_a_plain_version(spark, monkeypatch, gathered):
    monkeypatch.setattr(repeats, "GATHERED", gathered)
    check(spark, mixed_texts(gathered, 120))


def test_repetitive_and_odd_texts(spark):
    check(spark, ["a" * 99, "a" * 100, "a" * 101, "ab" * 300, "b" * 500, *ODD_TEXTS, "x" + "q" * 400, words(1, 40_000)[5000:9000]])


def test_texts_longer_than_a_piece(spark):
    long = words(7, 230_000)
    assert len(long) > repeats.PIECE
    check(spark, [long[-3000:], long, long[repeats.PIECE - 500 :][:1000]])


def test_repeated_and_missing_ids(spark):
    text = words(1, 80)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (1, "other")], "doc_id long, text string")
    for table in (docs, docs.withColumn("doc_id", F.col("doc_id").cast("string"))):
        result = sorted((str(r.doc_id), bytes(r.kept).decode()) for r in repeats.remove_repeated_bytes(table).collect())
        assert result == [("1", ""), ("1", ""), ("1", "other"), ("None", text)]
    assert repeats.remove_repeated_bytes(docs.limit(0)).count() == 0


def test_digest_columns(spark, tmp_path):
    texts = mixed_texts(9, 30)
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in jobs.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert found == {i: (*numbers, hashlib.sha256(kept).hexdigest()) for i, (*numbers, kept) in enumerate(plain(texts))}
