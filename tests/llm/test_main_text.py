"""Articles of made-up web pages."""

import time

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import words
from tillroll.llm.main_text import extract_main_text, main_text

A, B = words(1, 60), words(2, 50)
LINKS = "".join(f"<li><a href=/{i}>{words(i, 2)}</a></li>" for i in range(8))


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>T</title><script>var a='<p>{B}</p>'</script></head><body><nav><ul>{LINKS}</ul></nav>"
        f"<article><h1>Top</h1><p>{A}</p><p>{B}</p></article><footer>{words(9, 30)}</footer></body></html>",
        f"<body><header>{words(8, 20)}</header><div class='menu'><ul>{LINKS}</ul></div><div id=content><h1>Top</h1><p>{A}<p>{B}</div>"
        f"<div class='comments'><p>{words(7, 80)}</p></div><div class='sidebar'>{words(6, 70)}</div>",
        f"<table><tr><td><ul>{LINKS}</ul></td><td><h1>Top</h1><p>{A}</p><!-- <p>{words(5, 90)}</p> --><p>{B}</p></td></tr></table>"
        f"<form><p>{words(4, 60)}</p><input></form><div role='complementary'>{words(3, 60)}</div>",
    ],
    ids=["article", "divisions", "table"],
)
def test_article_without_surroundings(page):
    assert main_text(page) == f"Top\n{A}\n{B}"


@pytest.mark.parametrize(
    "page",
    [
        f"<body><div id=page class='has-sidebar'><article><h1>Top</h1><p>{A}</p><p>{B}</p></article><div class='sidebar'>{words(6, 70)}</div></div>",
        f"<body><div class='post comment-open'><h1>Top</h1><p>{A}</p><p>{B}</p><div class='share'>{words(5, 9)}</div></div>",
        f"<body><article><h1>Top</h1><p>{A}</p><p>{B}</p></article>"
        f"<div class='comments'><article class='comment'><p>{words(7, 200)}</p></article></div>",
        f"<html><head><title>T</title><meta charset=utf-8><body><h1>Top</h1><p>{A}</p><p>{B}</p></body></html>",
        f"<html><head><title>T</title><link rel=x><h1>Top</h1><p>{A}</p><p>{B}</p></html>",
    ],
    ids=["wrapper", "post", "comments", "open head", "no body tag"],
)
def test_articles_in_elements_named_like_surroundings(page):
    assert main_text(page) == f"Top\n{A}\n{B}"


@pytest.mark.parametrize(
    "page",
    [
        f"<body><form action=/x><input type=hidden name=state value=1><div id=content><h1>Top</h1><p>{A}</p><p>{B}</p></div></form>",
        f"<body><article title='The hidden truth' class='md:block hidden lg:flex'><h1>Top</h1><p>{A}</p><p>{B}</p></article>",
        f"<body><div title='The hidden truth' class='md:block hidden lg:flex'><h1>Top</h1><p>{A}</p><p>{B}</p></div>",
        f"<body><main><ul>{LINKS * 3}</ul><h1>Top</h1><p>{A}</p><div><ul>{LINKS}</ul></div><p>{B}</p></main>",
        f"<body><main><h1>Top</h1><p>{A}</p><div hidden><p>{B}</p></div><p style='color:red;display: none'>{A}</p><p>{B}</p></main>",
    ],
    ids=["page in a form", "hidden in a title", "hidden as a class", "menus in main", "hidden parts"],
)
def test_forms_menus_and_hidden_parts(page):
    assert main_text(page) == f"Top\n{A}\n{B}"


@pytest.mark.parametrize("broken", ["<i>{n}</u>{n}", "<u><div><i>{n}</u>{n}", "<i>{n}<p>x</p>{n}", "<div>{n}</span>{n}", "<b>{n}<header>{n}"])
def test_unmatched_tags_take_linear_time(broken):
    opening, closing = (part for part in broken.split("{n}")[:2])
    began = time.process_time()
    assert A in main_text(f"<p>{A}</p>" + opening * 100_000 + closing * 100_000)
    assert time.process_time() - began < 4


def test_references_and_white_space():
    assert main_text(f"<p>{A}\n\t &amp; &lt;b&gt; &#233;&nbsp;<b>x</b>y<br>z</p>") == f"{A} & <b> é xy z"


@pytest.mark.parametrize("page", [None, "", "   ", "<p>", "<!-- x", "<script>a", "<div class=", "</p></div>", "<nav>menu</nav>"])
def test_pages_without_text(page):
    assert main_text(page) == ""


def test_deep_broken_and_long_pages():
    assert A in main_text("<div>" * 5000 + f"<p>{A}")
    assert main_text(f"<p>{A}</b></i></p></table>") == A
    assert len(main_text(f"<article>{'<p>' + A + '</p>'}" * 2000)) > 500_000
    assert A in main_text("<a <b <" * 20_000 + f"<p>{A}</p>")


def test_table_of_pages(spark):
    pages = spark.createDataFrame([(1, f"<p>{A} 😀</p>"), (2, None), (2, None)], "page_id long, html string").withColumn("text", F.lit("own column"))
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect()) == [(1, f"{A} 😀", len(A) + 2), (2, "", 0), (2, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
