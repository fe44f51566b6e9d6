"""Test that each signal determines the language when stronger ones are absent. All URLs are synthetic."""

import random

import pytest

from pitchlake.llm.corpus import read_table
from pitchlake.llm.language_id import fit_text_model, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_partitioned_df,
    generate_words,
    add_dirty_rows,
)

PAGES_SCHEMA = "page_id long, url string, html string"
DOCS_SCHEMA = "text string, lang string"
SYLLABLES = {
    "de": "sch ein ung ß keit",
    "en": "th ing wh ly ed",
    "fr": "eau é que oi ment",
}


def generate_text(lang: str, num_words: int = 40) -> str:
    return " ".join(
        generate_words(random.Random(num_words), num_words, SYLLABLES[lang])
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(lang, 2000), lang) for lang in SYLLABLES] + [
        (None, "de"),
        ("x", None),
    ]
    return fit_text_model(create_partitioned_df(spark, rows, DOCS_SCHEMA))


def test_combines_text_markup_and_url_signals(spark, model):
    crawl = [("http://www.news.example.com/", generate_text("en"))] * 90
    crawl += [("http://a.shop.co.uk/", f'<html lang="fr">{generate_text("fr")}')] * 30
    crawl += [("http://de.example.com/", f'<html lang="de">{generate_text("de")}')] * 30
    crawl += [(None, f'<html lang="xx">{generate_text("de")}')] * 30
    hidden_html = f"<script>'</p>{generate_text('de', 300)}'</script><!-- {generate_text('de', 300)} -->"
    cases = [
        ("http://de.example.com/", f'<html lang="de">{generate_text("fr", 200)}', "fr"),
        (
            None,
            f"{hidden_html}<p class='{generate_text('de')}'>{generate_text('fr')}</p>",
            "fr",
        ),
        (None, "<HTML class=x LANG='FR-ca'>123", "fr"),
        (None, '<meta content="fr" http-equiv="Content-Language">', "fr"),
        (None, '<html lang="xx">', "de"),
        ("HTTP://user@DE.example.com.:8080/x", "", "de"),
        ("http://new.example.com/", None, "en"),
        ("http://b.shop.co.uk/", None, "fr"),
        ("http://other.co.uk/", None, "fr"),
        ("http://unseen.example.fr/", None, "fr"),
        ("not an address", None, "en"),
        (None, "1 " * 300_000 + generate_text("de"), "de"),
    ]
    rows = (
        [case[:2] for case in cases]
        + crawl
        + [(text, text) for text in EDGE_CASE_TEXTS]
    )
    pages = create_partitioned_df(
        spark, add_dirty_rows([(n, *row) for n, row in enumerate(rows)]), PAGES_SCHEMA
    )
    predictions = collect_by_id(
        identify_languages(pages.selectExpr("*", "1 lang", "1 host", "1 own"), model)
    )
    assert [predictions[n].lang for n in range(len(cases))] == [
        case[2] for case in cases
    ]
    assert len(predictions) == len(rows) and all(
        1 / 3 <= row.confidence <= 1 for row in predictions.values()
    )
    assert predictions[5][3:] == (None, None, "de.example.com", "com")


def test_identifies_held_out_documents_from_text_alone(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    holdout = docs.filter("doc_id % 4 = 0").selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html", "lang AS truth"
    )
    predictions = identify_languages(
        holdout, fit_text_model(docs.filter("doc_id % 4 != 0"))
    )
    assert (
        predictions.join(holdout, "page_id")
        .selectExpr("avg(int(lang = truth))")
        .first()[0]
        > 0.97
    )


def test_handles_ties_and_empty_input(spark, model):
    blank_page = create_partitioned_df(spark, [(1, "", "")], PAGES_SCHEMA)
    assert identify_languages(blank_page, model).first()[1:3] == ("de", 0.333333)
    assert (
        identify_languages(
            blank_page, fit_text_model(create_partitioned_df(spark, [], DOCS_SCHEMA))
        )
        .first()
        .lang
        == "und"
    )
    assert (
        identify_languages(
            create_partitioned_df(spark, [], PAGES_SCHEMA), model
        ).collect()
        == []
    )
