import re
from collections import Counter

import pytest

from playmart.llm import queries
from playmart.llm.exact_dedup import TEXT_DIGESTS, DigestIndex, text_digest
from playmart.storage.warehouse import Warehouse
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import (
    SimulatedCrash,
    assert_tables_equal,
    executed_plan,
    rows,
    crash_before_commit,
)


@pytest.mark.parametrize("corpus", ["sample_data", "odd_corpus", "empty_corpus"])
def test_exact_duplicates_match_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert_tables_equal(
        queries.exact_copies(spark, corpus_dir),
        run_reference_sql(corpus_dir, "exact_copies"),
    )


def test_new_batch_is_deduplicated_against_index_and_retries_are_idempotent(
    spark, warehouse
):
    DigestIndex(warehouse).admit(documents(spark, [(1, "One"), (2, "ONE"), (3, "É")]))
    new_batch_df = documents(spark, [(7, "one"), (8, "é"), (9, "New"), (10, "new")])
    with pytest.raises(SimulatedCrash):
        DigestIndex(
            Warehouse(
                spark, warehouse.location, audit=crash_before_commit(TEXT_DIGESTS)
            )
        ).admit(new_batch_df)
    for _ in range(2):
        result_df = (
            DigestIndex(Warehouse(spark, warehouse.location))
            .admit(new_batch_df)
            .drop("digest")
        )
        assert sorted(rows(result_df)) == [
            (7, 2, 1, False),
            (8, 8, 1, True),
            (9, 10, 2, False),
            (10, 10, 2, True),
        ]
    assert warehouse.table(TEXT_DIGESTS).read().count() == 4


def test_anti_join_does_not_shuffle_bucketed_index(spark, warehouse):
    index = DigestIndex(warehouse)
    docs_df = spark.range(1000).selectExpr("id AS doc_id", "string(id) AS text")
    index.admit(docs_df.filter("doc_id < 600"))
    unseen_df = index.unseen(docs_df.select(text_digest().alias("digest")))
    plan = executed_plan(unseen_df)
    assert (
        re.search(r"SortMergeJoin .* LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    assert unseen_df.count() == 400


def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark, warehouse):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (11, "again"), (11, "again")])
    )
    deduplicated_df = DigestIndex(warehouse).drop_copies(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row[0] for row in rows(deduplicated_df)) == Counter(
        [2, 3, 5, 6, 6, None, -9, 2**63 - 1, 11]
    )
