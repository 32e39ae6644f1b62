"""Token counts against the tokenizer itself."""

import os

from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents
from tillroll.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_tokenizer(spark, small_dir):
    texts = ODD_TEXTS + [
        "<|endoftext|>", "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "don't we'll I'M 12345 3.14", "ﬁ ½ ǅ İstanbul ΟΔΟΣ ΟΔΟΣ.",
        "é å 가", "\x1c\x1d a\x1eb\x1f", "日本語の文 한국어 ไทย", "a​b c\x85d", "</w> a</w>", "\x00\x01",
    ]
    texts += [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    tokenizer = Tokenizer.from_file(PATH)
    expected = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) if t else 0 for i, t in enumerate(texts)}
    counted = token_counts.token_counts(documents(spark, texts), PATH)
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == expected


def test_empty_table(spark):
    assert token_counts.token_counts(documents(spark, ["a"]).limit(0), PATH).count() == 0
