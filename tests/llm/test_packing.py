"""Packing: nothing is lost, nothing overflows, and sequences are well filled."""

import os
import random

from tests.llm.rows import ODD_TEXTS, documents, words
from tillroll.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_best_fit_fills_sequences():
    rng = random.Random(3)
    sizes = [rng.choice([rng.randint(1, 300), rng.randint(1, 8192)]) for _ in range(3000)]
    places = packing.best_fit(sizes)
    taken = {}
    for size, (sequence, offset, length) in zip(sizes, places):
        taken.setdefault((sequence, length), []).append((offset, offset + size))
    assert len({s for s, _ in taken}) == len(taken)
    for (_, length), spans in taken.items():
        spans.sort()
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:])) and spans[0][0] == 0
        assert length == min(n for n in packing.LENGTHS if n >= spans[-1][1])
    assert sum(sizes) > 0.98 * sum(length for _, length in taken)
    assert packing.best_fit([]) == []


def test_cheapest_length_is_opened():
    # Long sequences cost more per token, so short texts do not open them.
    assert {length for _, _, length in packing.best_fit([1000] * 40)} == {1024}
    assert packing.best_fit([5000])[0][2] == 8192


def test_texts_that_fill_half_a_sequence_share_longer_ones():
    assert packing.best_fit([600] * 3) == [(0, 0, 2048), (0, 600, 2048), (0, 1200, 2048)]


def test_documents_come_back_whole(spark):
    texts = ODD_TEXTS + [words(i, 5 + 40 * i) for i in range(60)]
    docs = documents(spark, texts)
    rows = packing.pack_documents(docs.unionByName(docs.where("doc_id = 20")), PATH, (256, 1024)).collect()
    pieces, used = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        pieces.setdefault(r.doc_id, []).append(r.text)
        assert (r.sequence is None) == (r.n_tokens == 0)
        if r.n_tokens:
            assert r.length in (256, 1024)
            used.setdefault((r.sequence, r.length), []).append((r.position, r.position + r.n_tokens))
    twice = pieces.pop(20)
    assert twice == [p for p in [texts[20]] for _ in range(2)]
    assert {i: None if p == [None] else "".join(p) for i, p in pieces.items()} == {i: t for i, t in enumerate(texts) if i != 20}
    for (_, length), spans in used.items():
        spans.sort()
        assert spans[-1][1] <= length and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0
