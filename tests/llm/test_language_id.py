"""Test held-out language ID accuracy and how each signal resolves ambiguous text. All pages are synthetic."""

import numpy as np
import pytest

from tallygrove.llm import queries
from tallygrove.llm.language_id import (
    identify_language,
    filter_by_language,
    with_language_signals,
)
from tallygrove.llm.language_profiles import fit_profiles
from tallygrove.llm.tables import PAGES
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# Two texts of equal length that share only their last word.
GERMAN = "zwischen durch nicht taxi"
FRENCH = "beaucoup jouer voila taxi"
EITHER = "taxi"


@pytest.fixture(scope="module")
def profiles(spark):
    training_rows = [
        (GERMAN, "de"),
        (FRENCH, "fr"),
        ("unlabelled", None),
        ("unknown", "und"),
        (None, "fr"),
    ]
    return fit_profiles(
        spark.createDataFrame(training_rows, "text string, lang string").coalesce(1)
    )


def test_identifies_language_of_held_out_documents_and_pages(spark, medium):
    expected = {(row["doc_id"], None): row["lang"] for row in medium["documents"]}
    expected |= {
        (None, row["page_id"]): row["url"].split("/")[3] for row in medium["pages"]
    }
    rows = queries.identified_languages(spark, medium.data_dir).collect()
    assert len(rows) == len(expected)
    for eval_rows in [row for row in rows if row.held_out], [
        row for row in rows if row.page_id is not None
    ]:
        assert (
            np.mean(
                [
                    row.kept and row.language == expected[row.doc_id, row.page_id]
                    for row in eval_rows
                ]
            )
            > 0.98
        )


def test_signals_break_ties_without_overriding_unambiguous_text(
    spark, profiles, as_if_large
):
    background_rows = [
        ("", GERMAN, "www.eins.com", "de"),
        ("", FRENCH, "www.un.com", "fr"),
    ] * 20
    cases = {
        ("host", EITHER, "www.un.com", None): "fr",
        ("other host", EITHER, "www.eins.com", None): "de",
        ("domain", EITHER, "new.un.com", None): "fr",
        ("suffix", EITHER, "unseen.fr", None): "fr",
        ("other suffix", EITHER, "unseen.at", None): "de",
        ("markup", EITHER, "unseen.net", "fr"): "fr",
        ("other markup", EITHER, "unseen.org", "de"): "de",
        ("clear text", GERMAN, "www.un.com", "fr"): "de",
        ("other script", "совсем другой язык и письмо", "www.un.com", "ru"): "und",
        ("no letters", "12 + 3", "www.un.com", "fr"): "und",
        ("null", None, None, None): "und",
    }
    rows = [*background_rows, *cases, ("tie", EITHER, "unseen.info", None)]
    pages_df = spark.createDataFrame(
        rows, "name string, text string, site string, stated string"
    ).coalesce(2)
    results = {
        row.name: row
        for row in identify_language(
            pages_df, profiles, host="site", declared="stated"
        ).collect()
    }
    assert {case: results[case[0]].language for case in cases} == cases
    assert (
        results["tie"].confidence == pytest.approx(0.5, abs=0.03)
        and results["null"].confidence == 0
    )
    assert all(
        results[name].confidence > 0.8
        for name in ("host", "suffix", "markup", "clear text")
    )
    # The domain's other pages count as 20.5 French and 1.5 German. The other .com pages, all German, add pseudo-counts of 0.6 and 4.4.
    assert results["domain"].confidence == pytest.approx(
        (20.5 + 0.6) / (22 + 5), abs=0.01
    )


def test_extracts_signals_from_html_and_url(spark):
    pages = [
        (
            1,
            "https://Me@WWW.Site.DE.:81/x",
            '<HTML data-lang="xx" Lang="DE-at"><nav>up</nav>ein&amp;zwei<!-- <b> -->',
        ),
        (
            2,
            "nowhere",
            "<meta content='fr' http-equiv=Content-Language><script>a = '<p>'</script>un",
        ),
        (3, None, None),
    ]
    signal_rows = with_language_signals(
        spark.createDataFrame(pages, PAGES.schema)
    ).collect()
    actual = [
        (row.host, row.declared, row.text and row.text.split()) for row in signal_rows
    ]
    assert actual == [
        ("www.site.de", "de", ["ein", "zwei"]),
        ("", "fr", ["un"]),
        ("", None, None),
    ]


def test_filter_keeps_target_language_rows_unchanged(spark, profiles):
    french_rows = [(100, FRENCH, None, None, None)] * 2 + [
        (None, FRENCH * 5_000, "de", "src0", 1)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*make_edge_case_rows()[:4], *french_rows, (101, GERMAN, "fr", "src0", 1)],
        )
    )
    filtered_df = filter_by_language(docs_df, profiles, ["fr"], host="source")
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df, with_conflicting_columns(make_documents_df(spark, french_rows))
    )


def test_filter_keeps_text_ambiguous_between_target_languages(spark, profiles):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate([GERMAN, FRENCH, EITHER, "42"])
        ],
    )
    assert_same_rows(
        filter_by_language(docs_df, profiles).select("doc_id"), [(0,), (1,), (2,)]
    )


def test_query_classifies_every_edge_case_row(spark, odd_corpus, empty_corpus):
    rows = queries.identified_languages(spark, odd_corpus.data_dir).collect()
    assert len(rows) == len(odd_corpus["documents"]) + len(odd_corpus["pages"])
    assert all(
        row.language in ("en", "und") and 0 <= row.confidence <= 1 for row in rows
    )
    assert queries.identified_languages(spark, empty_corpus).collect() == []


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, GERMAN, None, None, None)])
    assert_same_rows(
        identify_language(docs_df, fit_profiles(docs_df), carry=["doc_id"]),
        [(1, "und", 0.0, {"und": 0.0})],
    )
