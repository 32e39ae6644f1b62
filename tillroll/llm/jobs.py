"""The operators applied to a folder of tables.

Every job takes (spark, tables_dir) and reads whole tables: ``documents``
(doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text), ``conversations`` (conv_id, turn, role, text)
and ``embeddings`` (vec_id, embedding, label).  Tokenizer files are found in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontaminate,
    language,
    main_text,
    packing,
    passages,
    perplexity,
    repeats,
    simhash,
    token_counts,
    vector_codes,
    vectors,
    whitening,
)
from tillroll.llm import perspectives as chat
from tillroll.llm.graph import stored

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Whether a document belongs to the held-out fold, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == 0, F.lit(False))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page: page_id, url, text, n_chars."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a bigram model of nine tenths of the documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", _fold(10).alias("held_out"))
    model = perplexity.fit_bigrams(docs.where(~F.col("held_out")))
    scored = perplexity.score_texts(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their place in a training sequence."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_path())


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of four fifths of the documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", _fold(5).alias("held_out"))
    filters = language.fit_languages(docs.where(~F.col("held_out")))
    return language.predict_languages(docs.drop("lang"), filters).select("doc_id", "held_out", "lang_pred", "score")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that an earlier document has too: doc_id, word span, the earlier document, similarity."""
    found = passages.repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "first_word", "end_word", "source_id", "similarity")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.simhash_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the benchmark items found."""
    found = decontaminate.match_benchmark(
        _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark")
    )
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        decontaminate.sha256_of_items().alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds the context of 2048 tokens."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.token_counts(docs, tokenizer_path())
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def chat_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One training example per conversation and participant."""
    return chat.perspectives(_table(spark, tables_dir, "conversations"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's near-duplicate links and group."""
    return vectors.link_vectors(_table(spark, tables_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the 32 leading principal components, one row per component."""
    return whitening.whiten_vectors(_table(spark, tables_dir, "embeddings"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's short code with its error and that of all vectors of its label."""
    table = _table(spark, tables_dir, "embeddings")
    books = vector_codes.fit_codebooks(table)
    entries = ",".join(str(x) for book in books for x in book.ravel())
    coded = stored(vector_codes.encode_vectors(table, books), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much of it repeats earlier text of 100 bytes or more, and a digest of the rest."""
    found = repeats.remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
