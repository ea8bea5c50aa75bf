"""Tests for removing boilerplate lines repeated across pages of the same host."""

from pyspark.sql import functions as F

from loantide.llm import queries
from loantide.llm.boilerplate import find_boilerplate_lines, remove_boilerplate
from loantide.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.compare import assert_tables_equal, to_sorted_rows
from tests.llm.corpus import (
    index_by_doc_id,
    make_df,
    make_edge_case_documents_df,
    read,
    run_sql,
)

PAGES_SCHEMA = "doc_id long, source string, text string"


def test_cleaned_texts_match_reference_sql(spark, corpus):
    expected = run_sql(
        queries.load_sql_statement("texts_without_boilerplate"), documents=read(corpus)
    )
    assert sum(expected["n_dropped_lines"].to_pylist()) > 0
    assert_tables_equal(queries.texts_without_boilerplate(spark, corpus), expected)


def test_ratio_threshold_is_per_host_and_exclusive(spark):
    host_a_texts = [
        "menu\nhalf\none\nmenu",
        " menu\r\nhalf\n\ntwo",
        "menu",
        "echo\necho\necho",
    ]
    host_b_texts = ["menu\nthree", "menu\nfour", "five", "six", None]
    pages = [("https://a.example/x", text) for text in host_a_texts] + [
        ("http://b.example", text) for text in host_b_texts
    ]
    pages_df = make_df(
        spark,
        "doc_id long, url string, text string",
        [(doc_id, *page) for doc_id, page in enumerate(pages)],
    )
    host = F.try_parse_url("url", F.lit("HOST"))
    assert to_sorted_rows(
        find_boilerplate_lines(pages_df, host, 0.5, 2).drop("line_hash")
    ) == [("a.example", 3, 4)]
    assert to_sorted_rows(remove_boilerplate(pages_df, host, 0.5, 2).drop("url"))[
        :5
    ] == [
        (0, "half\none", 4, 2),
        (1, "half\n\ntwo", 4, 1),
        (2, "", 1, 1),
        (3, "echo\necho\necho", 3, 0),
        (4, "menu\nthree", 2, 0),
    ]


def test_cleans_pages_with_null_or_duplicate_ids_independently(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (None, None, "menu\na"),
            (None, "", "b\nmenu"),
            (1, None, "menu\nc"),
            (1, "", "d"),
        ],
    )
    assert to_sorted_rows(remove_boilerplate(pages_df, min_pages=3).select("text")) == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_handles_pages_with_many_lines(spark):
    shared_lines = "\n".join(f"line {n}" for n in range(30_000))
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(doc_id, "site", f"{shared_lines}\nown {doc_id}") for doc_id in range(2)],
    )
    assert to_sorted_rows(remove_boilerplate(pages_df, min_pages=2).select("text")) == [
        ("own 0",),
        ("own 1",),
    ]


def test_skewed_line_lookup_shuffles_only_above_broadcast_limit(spark, capsys):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(doc_id, "site", f"menu\nown {doc_id}") for doc_id in range(9)],
    )
    broadcast_join_df = remove_boilerplate(pages_df)
    spark.conf.set(BROADCAST_LIMIT_SETTING, "0")
    try:
        shuffle_join_df = remove_boilerplate(pages_df)
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)
    for cleaned_df, expected_shuffles in ((broadcast_join_df, 0), (shuffle_join_df, 2)):
        cleaned_df.explain()
        assert (
            capsys.readouterr().out.count("Exchange hashpartitioning(host")
            == expected_shuffles
        )
        assert to_sorted_rows(cleaned_df.select("text")) == [
            (f"own {doc_id}",) for doc_id in range(9)
        ]


def test_handles_edge_cases_and_empty_input(spark):
    df = make_edge_case_documents_df(spark)
    cleaned_df = remove_boilerplate(df, min_pages=2)
    actual = index_by_doc_id(cleaned_df)
    assert (
        cleaned_df.columns == [*df.columns, "n_dropped_lines"]
        and cleaned_df.count() == df.count()
    )
    assert (actual[0].text, actual[0].n_lines, actual[1].text, actual[1].n_lines) == (
        None,
        0,
        "",
        1,
    )
    assert {
        doc_id
        for doc_id, row in index_by_doc_id(df).items()
        if actual[doc_id].text != row.text
    } == {101}
    assert (
        actual[101].host == actual[101].row == "extra"
        and remove_boilerplate(df.limit(0)).isEmpty()
    )
