"""The bigram model against the textbook formulas on dictionaries."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents, words
from tillroll.llm import perplexity

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")) + ["\n"]


def plain_scores(training, texts):
    pairs = Counter(p for t in training for p in zip(["\n", *split(t)], split(t)))
    counts = Counter(w for t in training for w in split(t))
    followers, preceded = defaultdict(list), Counter(b for _, b in pairs)
    for (a, _), n in pairs.items():
        followers[a].append(n)
    d = perplexity.discounts([sum(n == i for n in pairs.values()) for i in (1, 2, 3, 4)])
    e = perplexity.discounts([sum(n == i for n in preceded.values()) for i in (1, 2, 3, 4)])
    left_over = sum(e[min(n, 3)] for n in preceded.values()) / len(pairs)

    def probability(a, b):
        lower = max(preceded[b] - e[min(preceded[b], 3)], 0) / len(pairs) + left_over / (len(counts) + 1)
        if not followers[a]:
            return lower
        total = sum(followers[a])
        return max(pairs[a, b] - d[min(pairs[a, b], 3)], 0) / total + sum(d[min(n, 3)] for n in followers[a]) / total * lower

    for a in [*list(counts)[:20], "never seen"]:
        assert sum(probability(a, b) for b in [*counts, "never seen"]) == pytest.approx(1)
    return [sum(math.log10(probability(a, b)) for a, b in zip(["\n", *split(t)], split(t))) for t in texts]


def test_scores_equal_the_formulas(spark):
    vocabulary = words(0, 60).split()
    texts = [" ".join(vocabulary[(i * j + j * j) % (20 + i % 40)] for j in range(30 + i)) for i in range(60)] + [t for t in ODD_TEXTS if len(t or "") < 1000]
    training = texts[:40] + ODD_TEXTS[:8]
    model = perplexity.fit_bigrams(documents(spark, training), parts=5)
    assert model.train_tokens == sum(len(split(t)) for t in training)
    rows = sorted(perplexity.score_texts(documents(spark, texts).select("doc_id", "text"), model).collect())
    assert [r.score for r in rows] == pytest.approx(plain_scores(training, texts))
    known = {w for t in training for w in split(t)}
    assert [(r.n_tokens, r.n_known) for r in rows] == [(len(split(t)), sum(w in known for w in split(t))) for t in texts]
    assert all(r.perplexity == pytest.approx(10 ** (-r.score / r.n_tokens)) for r in rows)


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text", None])
    model = perplexity.fit_bigrams(docs.limit(0))
    assert [r.n_known for r in perplexity.score_texts(docs, model).collect()] == [0, 0]
    assert perplexity.score_texts(docs.limit(0), model).count() == 0


def test_counts_beyond_32_bits_add_up():
    pairs = np.array([(1, 2, 5), (3, 4, 2**32 - 1), (5, 6, 2**33 + 7), (7, 8, 2**40)], perplexity._PAIR)
    total = Counter()
    for data in perplexity.packed(pairs[:3]):
        for before, word, n in perplexity.unpacked(data).tolist():
            total[before, word] += n
    assert total == {(1, 2): 5, (3, 4): 2**32 - 1, (5, 6): 2**33 + 7}


def test_frequent_tokens_are_found_in_all_tasks(spark):
    texts = [f"the {words(i, 300)}" for i in range(40)] + ["rare " * 50_000]
    found = set(perplexity.frequent_tokens(documents(spark, texts).select("text")).tolist())
    the, rare, other = (int(perplexity.hash_words(w)[0][0]) for w in (b"the", b"rare", words(3, 1).encode()))
    assert rare in found and the not in found and other not in found
    assert perplexity.frequent_tokens(documents(spark, texts).select("text").limit(0)).size == 0
