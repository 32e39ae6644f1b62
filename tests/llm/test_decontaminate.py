"""Benchmark matches against a search for every window in every document."""

import re

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, words
from tillroll.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_match(text, items, window=10):
    own = split(text)
    hit, found = set(), set()
    for item, phrase in items:
        phrase = split(phrase)
        size = min(window, len(phrase))
        windows = {tuple(phrase[i : i + size]) for i in range(len(phrase) - size + 1)} if phrase else ()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_matches_equal_plain_search(spark):
    a, b, c = words(1, 30), words(2, 12), "short item"
    items = [(1, a), (2, b), (3, c), (10, a), (4, None), (5, "..."), (6, "x x x x x x x x x x x")]
    texts = [
        f"{words(3, 50)} {a[20:]} {b.upper()}", f"so SHORT... item! and {c}", "x " * 25, " ".join(a.split()[:9]),
        " ".join(a.split()[:10]), f"{b}\n{b}", f"no-{a.replace(' ', '--')}", *ODD_TEXTS,
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts).withColumn("hits", F.lit("own column"))
    for row in decontaminate.match_benchmark(docs, benchmark).collect():
        expected = plain_match(texts[row.doc_id], items)
        assert (row.n_words, sum(h.end - h.start for h in row.hits), row.hit_items) == expected


def test_several_passes_find_the_same(spark, monkeypatch):
    items = [(i, words(i, 25)) for i in range(20)]
    docs = documents(spark, [f"{words(99 + i, 20)} {items[i][1]} {items[-i][1]}" for i in range(20)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    once = sorted(decontaminate.match_benchmark(docs, benchmark).collect())
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 700)
    divided = decontaminate.match_benchmark(docs, benchmark.unionByName(benchmark))
    assert sorted(divided.collect()) == once
    # One Python stage, however many parts the benchmark has.
    assert divided._jdf.queryExecution().analyzed().toString().count("MapInArrow") == 1


def test_passages_are_cut_and_clean_documents_stay(spark):
    item, clean = words(1, 20), "  Clean\ttext stays, byte for byte.  "
    docs = documents(spark, [f"Véry first. {item}. Last.", clean, item, None, ""])
    rest = decontaminate.remove_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: (r.text, r.n_chars) for r in rest.collect()} == {
        0: ("Véry first. . Last.", 19), 1: (clean, len(clean)), 3: (None, None), 4: ("", 0)
    }


def test_empty_benchmark_and_empty_table(spark):
    docs = documents(spark, ["some text"])
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.match_benchmark(docs, none).first().hits == []
    assert decontaminate.match_benchmark(docs.limit(0), none).count() == 0
