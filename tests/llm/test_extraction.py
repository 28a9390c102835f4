import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.llm.extraction import (
    ExtractionModel,
    find_max_subarray,
    label_declared_articles,
    fit_extraction_model,
    extract_main_text,
)
from milepost.llm.queries import page_texts
from milepost.sources.tables import load_table
from tests.llm.texts import generate_prose, with_clashing_columns
from tests.support import rows, make_df

# All pages in this module are synthetic.
FIRST = generate_prose(1, 80)
SECOND = generate_prose(2, 50)
NOISE = generate_prose(3, 12)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"Title\n{FIRST}\n{SECOND}\nEnd."
LINKS_HTML = "<ul>" + "<li><a href='/a?b>c'>Section name</a>" * 6 + "</ul>"
ADVERT_HTML = f"<div class='ad-slot'><div><div><p>{NOISE}</p></div></div></div>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{generate_prose(4, 900)}</article></section></main>"
    f"<aside><article>{NOISE}</article></aside><footer>{NOISE}</footer>",
    "named blocks": f"<body class='has-sidebar'><div id=cookie-notice><p>{NOISE}</div>"
    f"<div class=post>{ARTICLE_HTML}</div><div class=comments><p>{generate_prose(4, 900)}</div>",
    "unnamed blocks": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{NOISE}</p>{LINKS_HTML}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{NOISE}</table>",
    "advert amid the text": "<div>"
    + ARTICLE_HTML.replace("</p><p>", f"</p>{ADVERT_HTML}<p>", 1)
    + "</div>",
    "furniture in the article": "<article>"
    + ARTICLE_HTML.replace(
        "<h1>Title</h1>", f"<header><h1>Title</h1></header>{ADVERT_HTML}"
    )
    + f"<form><label>{NOISE}</label><button>Send</button></form><article>{NOISE}</article>",
    "form around the page": f"<form><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
    "unclosed menu": f"<nav>{LINKS_HTML}<article>{ARTICLE_HTML}</article><div hidden>{NOISE}</div>",
}


def extract_article_text(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("<[^>]*>", inner_html)
    )
    return "\n".join(filter(None, blocks))


@pytest.fixture(scope="module")
def pages(spark, sample_data):
    return load_table(spark, str(sample_data / "sf0.01"), "pages")


@pytest.fixture(scope="module")
def model(pages):
    return fit_extraction_model(label_declared_articles(pages.filter("page_id < 100")))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_text_from_unseen_layouts(model, layout):
    assert model.extract(LAYOUTS[layout]) == EXPECTED_TEXT
    assert ExtractionModel({}).extract(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just   text,\n1 < 2", "just text, 1 < 2"),
        ("<article><p>a&nbsp; &amp;lt; &#x1F642;<b>b</b>c<br>d", "a &lt; 🙂bc\nd"),
        (
            "<title>t</title><script>'</p>x'</script><!-- <p>c --><STYLE>p{}</STYLE><P>seen",
            "seen",
        ),
        (
            "<article><p>see <a href=x>this</a></p><p><a href=y>a link",
            "see this\na link",
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
        ("<p>cut off <a href='", "cut off"),
        ("<p>before<script>never closed", "before"),
        (f"<nav>{LINKS_HTML}</nav><footer>{NOISE}</footer>", ""),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:12],
)
def test_handles_markup_and_whitespace(model, page, text):
    assert model.extract(page) == text


def test_learns_opaque_class_names_from_labels(spark):
    def make_page(n):
        return f"<div class=k1><p>{generate_prose(n, 40)}</div><div class=zz><p>{generate_prose(-n - 99, 90)}</div>"

    examples = [(make_page(n), generate_prose(n, 40)) for n in range(50)]
    labelled_df = make_df(spark, examples, "html string, text string")
    assert ExtractionModel({}).extract(make_page(77)) != generate_prose(77, 40)
    assert fit_extraction_model(labelled_df).extract(make_page(77)) == generate_prose(
        77, 40
    )


def test_extracts_held_out_pages_without_article_tags(pages, model):
    untagged_html = F.regexp_replace("html", "article>", "div>")
    held_out = (
        pages.filter("page_id >= 100")
        .select("html", untagged_html)
        .toDF("original", "html")
    )
    results = held_out.select("original", extract_main_text(model)).collect()
    assert [text for _, text in results] == [
        extract_article_text(page) for page, _ in results
    ]


def test_extracts_text_from_sample_pages(spark, sample_data, pages):
    result_df = page_texts(spark, str(sample_data / "sf0.01"))
    expected = [
        (page_id, url, extract_article_text(page)) for page_id, url, page in rows(pages)
    ]
    assert rows(result_df) == [(*row, len(row[2])) for row in expected]


@pytest.mark.parametrize("n_rows", [0, 5])
def test_handles_edge_case_rows(spark, n_rows):
    long_text = "long " * 100_000 + "end"
    cases = [
        (1, None, ""),
        (2, "", ""),
        *[(3, "<article>a", "a")] * 2,
        (None, f"<p>{long_text}", long_text),
    ]
    pages = make_df(spark, cases[:n_rows], "page_id long, html string, text string")
    pages = with_clashing_columns(pages)
    extracted_df = pages.withColumn(
        "text", extract_main_text(fit_extraction_model(label_declared_articles(pages)))
    )
    assert rows(extracted_df) == rows(pages)
