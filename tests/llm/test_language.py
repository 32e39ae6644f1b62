"""Languages of held-out documents."""

from pyspark.sql import functions as F

from tests.llm.rows import DOCS, ODD_TEXTS, documents, words
from tillroll.llm import language


def test_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 0
    filters = language.fit_languages(docs.where(~held_out))
    found = language.predict_languages(docs.where(held_out), filters)
    assert found.where("score between 0 and 1").count() == found.count()
    right, n = found.where(F.col("lang").isNotNull()).agg(F.count_if(F.expr("lang_pred = lang")), F.count("*")).first()
    assert right >= 0.98 * n


def test_odd_texts(spark, medium_dir):
    filters = language.fit_languages(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    rows = sorted(language.predict_languages(documents(spark, ODD_TEXTS), filters).collect())
    for r, text in zip(rows, ODD_TEXTS):
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert r.lang_pred in (*filters.languages, "und")


def test_filters_hold_every_sequence_they_were_given():
    grams = language.sequences("a few words to put into the filters")
    filters = language.LanguageFilters.of(["xx", "yy"], grams, grams % 2 + 1)
    assert filters.predict("a few words to put into the filters", filters.false_rates())[1] > 0


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["text", None])
    filters = language.fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.predict_languages(docs, filters).collect()} == {"und"}
    assert language.keep_languages(docs.limit(0)).count() == 0


def test_only_texts_without_letters_are_dropped(spark):
    docs = documents(spark, ["Some text.", "123 ...", None, "x"]).withColumn("lang_pred", F.lit("own column"))
    kept = language.keep_languages(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3]


def test_texts_stay_when_no_document_has_a_label(spark):
    docs = documents(spark, ["Some text.", "123 ...", None, "Ωμέγα"]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in language.keep_languages(docs).collect()) == [0, 3]


def test_more_languages_than_bits_in_a_word(spark):
    # Each made-up language has words of its own, three texts of each.
    rows = [(3 * i + j, words(i, 40), f"l{i:03}", "made-up", 0) for i in range(150) for j in range(3)]
    docs = spark.createDataFrame(rows, DOCS)
    filters = language.fit_languages(docs)
    assert len(filters.languages) == 150
    assert language.predict_languages(docs, filters).where("lang_pred <> lang").count() == 0


def test_a_language_with_two_texts_is_predicted(spark, medium_dir):
    # Made-up words in letters that no other text has.
    rare = ["".join(chr(0x10D0 + ord(c) % 33) if c != " " else c for c in words(i, 60)) for i in (1, 2, 3)]
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labelled = docs.unionByName(spark.createDataFrame([(-1, rare[0], "zz", "made-up", 0), (-2, rare[1], "zz", "made-up", 0)], DOCS))
    filters = language.fit_languages(labelled)
    found = language.predict_languages(documents(spark, rare), filters).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(0, "zz"), (1, "zz"), (2, "zz")]
    others = language.predict_languages(docs.where("lang is not null"), filters)
    assert others.where("lang_pred = lang").count() >= 0.98 * others.count()


def test_only_wanted_languages_stay_and_missing_labels_are_filled_in(spark):
    # Made-up languages with words of their own; the last text of each has no label.
    rows = [(10 * i + j, f"{words(i, 40)} {words(100 * i + j, 3)}", None if j == 9 else name, "made-up", 0) for i, name in enumerate(["aa", "bb", "cc"], 1) for j in range(10)]
    docs = spark.createDataFrame(rows, DOCS)
    everything = {r.doc_id: r.lang for r in language.keep_languages(docs).collect()}
    assert everything == {i: ["aa", "bb", "cc"][i // 10 - 1] for i in (r[0] for r in rows)}
    assert {r.doc_id // 10 for r in language.keep_languages(docs, ["aa", "cc"]).collect()} == {1, 3}
    assert language.keep_languages(docs, []).count() == 0
