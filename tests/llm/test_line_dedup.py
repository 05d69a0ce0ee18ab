from collections import Counter

import pytest

from playmart.llm import line_dedup, queries
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, make_df, rows


@pytest.mark.parametrize("corpus", ["sample_data", "empty_corpus"])
def test_boilerplate_removal_matches_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert_tables_equal(
        queries.texts_without_boilerplate(spark, corpus_dir),
        run_reference_sql(corpus_dir, "texts_without_boilerplate"),
    )


def test_boilerplate_threshold_counts_distinct_sites_not_occurrences(spark):
    input_rows = [
        (1, "Subscribe\nOwn footer\n\nFirst story\n Subscribe\r", "a"),
        (2, "Own footer\n\nOwn footer\nShared by two", "a"),
        (3, "\nShared by two\nSubscribe\nsubscribe", "b"),
        (4, "Subscribe", None),
    ]
    assert sorted(
        rows(line_dedup.remove_boilerplate(documents(spark, input_rows), min_sites=3))
    ) == [
        (1, "Own footer\n\nFirst story", "a", 2),
        (*input_rows[1], 0),
        (3, "\nShared by two\nsubscribe", "b", 1),
        (4, "", None, 1),
    ]


def test_lines_within_sketch_error_of_threshold_are_counted_exactly_across_crawls(
    spark,
):
    site_counts = [10, 1500, *range(2990, 3010), 6000]
    lines_df = make_df(spark, "spread", zip(site_counts)).selectExpr(
        "spread", "explode(sequence(1, spread)) AS source"
    )
    docs_df = lines_df.selectExpr(
        "spread AS doc_id", "concat('on ', spread, ' sites') AS text", "source"
    )
    crawls = [
        line_dedup.get_line_occurrences(docs_df.filter(predicate))
        for predicate in ("source <= 2000", "source > 1000")
    ]
    occurrences_df = crawls[0].union(crawls[1])
    sketches_df = line_dedup.merge_sketches(*map(line_dedup.site_sketches, crawls))

    def get_site_counts(df):
        return sorted(
            row[0]
            for row in rows(
                occurrences_df.join(df, "line").select("doc.doc_id").distinct()
            )
        )

    expected = [site_count for site_count in site_counts if site_count >= 3000]
    assert (
        get_site_counts(
            line_dedup.find_boilerplate_lines(sketches_df, occurrences_df, 3000)
        )
        == expected
    )
    assert (
        get_site_counts(sketches_df.filter("hll_sketch_estimate(sketch) >= 3000"))
        != expected
    )


def test_boilerplate_removal_preserves_edge_case_rows_and_extra_columns(spark):
    first_line, rest = LONG_TEXT.split("\n", 1)
    input_rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, first_line, "x"),
        (None, f"kept\n{first_line}", "y"),
        (None, f"kept\n{first_line}", "y"),
    ]
    cleaned_df = line_dedup.remove_boilerplate(
        with_conflicting_columns(documents(spark, input_rows)), min_sites=3
    )
    replacements = {LONG_TEXT: rest, first_line: "", f"kept\n{first_line}": "kept"}
    assert Counter(rows(cleaned_df)) == Counter(
        (
            doc_id,
            replacements.get(text, text or ""),
            source,
            *["extra"] * len(CONFLICTING_COLUMNS),
            int(text in replacements),
        )
        for doc_id, text, source in input_rows
    )
