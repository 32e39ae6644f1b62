"""The columns that jobs derive from their operators, against plain versions, and the stages of the pipeline."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import documents, words
from tillroll.llm import jobs

BENCHMARK = {"b2": words(900, 30), "b10": words(901, 12), "b3": words(902, 4), "b4": words(903, 15), "b5": None}


def texts():
    own = [words(i, 30 + 7 * i) for i in range(40)]
    own[3] = f"{words(50, 20)} {BENCHMARK['b2']} {BENCHMARK['b10'].upper()} {words(51, 20)}"
    own[7] = f"{words(52, 5)}, {BENCHMARK['b3']}. {' '.join(BENCHMARK['b4'].split()[2:13])} {words(53, 5)}"
    return own + [None, "", "123", own[5], own[5] + " x", words(60, 3000)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, texts()).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*BENCHMARK.items()], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def held_out(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds == 0


def test_scores_by_counts_alone(spark, tables):
    split = [re.findall(r"[^\x20\x09-\x0d]+", (t or "").lower()) + ["\n"] for t in texts()]
    counts = Counter(w for i, own in enumerate(split) if not held_out(i, 10) for w in own)
    total = sum(counts.values())
    found = {r.doc_id: r for r in jobs.document_perplexity(spark, tables).collect()}
    assert len(found) == len(split)
    for i, own in enumerate(split):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(i, 10), len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_language_columns(spark, tables):
    found = {r.doc_id: r for r in jobs.document_language(spark, tables).collect()}
    for i, text in enumerate(texts()):
        assert found[i].held_out == held_out(i, 5)
        assert found[i].lang_pred == ("en" if re.search("[a-z]", text or "") else "und")


def test_benchmark_columns(spark, tables):
    def split(text):
        return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())

    windows = {}
    for item, text in BENCHMARK.items():
        own = split(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(item)
    found = {r.doc_id: r for r in jobs.benchmark_overlap(spark, tables).collect()}
    for i, text in enumerate(texts()):
        own, hit, items = split(text), set(), set()
        for length in {len(w) for w in windows}:
            for at in range(len(own) - length + 1):
                if (window := tuple(own[at : at + length])) in windows:
                    hit |= set(range(at, at + length))
                    items |= windows[window]
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(found[i])[1:] == (len(own), len(hit), len(items), digest, bool(hit))
    assert found[3].n_items == 2 and found[7].n_items == 2


def test_token_columns(spark, tables):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    found = {r.doc_id: tuple(r)[1:] for r in jobs.document_tokens(spark, tables).collect()}
    for i, text in enumerate(texts()):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), n, n > 2048)
    assert found[len(found) - 1][2]


def test_group_columns(spark, tables):
    found = {r.doc_id: r for r in jobs.document_groups(spark, tables).collect()}
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in found.values())
    assert found[43].fingerprint == found[5].fingerprint and found[43].component_id == found[5].component_id == 5
    assert found[40].fingerprint == "0" * 16 and found[41].component_id == 40


def test_each_stage_changes_only_what_it_is_for(spark, tables):
    shared, stages = words(70, 80), dict(corpus_pipeline.STAGES)
    rows = [words(80, 200), "12 34", words(80, 200), f"{words(81, 60)} {shared}", f"{words(82, 60)} {shared}", f"{words(83, 60)} {BENCHMARK['b2']}", words(84, 90)]
    docs = documents(spark, rows)

    def after(name, table):
        result = stages[name](spark, table, tables)
        assert result.columns == docs.columns
        return result, {r.doc_id: r.text for r in result.collect()}

    docs, kept = after("language", docs)
    assert kept == {i: t for i, t in enumerate(rows) if i != 1}
    docs, kept = after("near-duplicates", docs)
    assert kept == {i: t for i, t in enumerate(rows) if i not in (1, 2)}
    docs, kept = after("repeated passages", docs)
    assert kept.pop(4).strip() == words(82, 60) and kept == {i: rows[i] for i in (0, 3, 5, 6)}
    docs, kept = after("benchmark text", docs)
    assert kept.pop(5).strip() == words(83, 60) and kept.pop(4).strip() == words(82, 60) and kept == {i: rows[i] for i in (0, 3, 6)}
    packed = stages["packing"](spark, docs, tables).collect()
    assert {r.doc_id for r in packed} == {0, 3, 4, 5, 6}
