"""Test line deduplication against hand-computed results and the reference SQL."""

from lateflow.llm import queries
from lateflow.llm.expected import REMOVED_LINES_SQL
from lateflow.llm.line_dedup import drop_repeated_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents,
    sort_rows,
    query_documents,
)

# (doc_id, input text, expected text) with min_documents=3 and min_length=4 code points.
CASES = [
    (1, "Menu\nown\n\tMENU \r\nabc", "own\nabc"),
    (2, "menu", ""),
    (2, "another text of that id\n\nmenu\n", "another text of that id\n\n"),
    (9, "abc\nmenu\nMenu", "abc\nmenu\nMenu"),
    (3, "abc\n\xa0menu\nÉlan\n🏙🏙", "abc\n\xa0menu\nÉlan\n🏙🏙"),
    (4, "élan\n🏙🏙\nonce\nonce\nonce\nüBER", "élan\n🏙🏙\nonce\nonce\nonce"),
    *[(5, "élan\n🏙🏙\nüber", "élan\n🏙🏙")] * 3,
    (None, "übeR", "übeR"),
    (6, None, ""),
    (7, "", ""),
]


def test_drops_repeated_lines_from_all_but_last_document(spark, either_size):
    deduped_df = drop_repeated_lines(
        make_documents(spark, [case[:2] for case in CASES]),
        min_documents=3,
        min_length=4,
    )
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        (doc_id, expected) for doc_id, _, expected in CASES
    )
    counts = {(row.doc_id, row.n_lines, row.n_dropped) for row in deduped_df.collect()}
    assert {(1, 4, 2), (2, 1, 1), (2, 4, 1), (9, 3, 0), (6, 1, 0), (7, 1, 0)} <= counts
    assert_extra_columns_unchanged(deduped_df)


def test_handles_very_long_texts_and_lines_in_linear_time(spark):
    lines = [f"line {n}" for n in range(60_000)] + ["é" * 400_000]
    deduped_df = drop_repeated_lines(
        make_documents(spark, [(1, "\n".join(lines)), (2, "\n".join(lines[::2]))]), 2, 1
    )
    assert deduped_df.filter("doc_id = 1").select("text").first().text == "\n".join(
        lines[1::2]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_data):
    assert_same_rows(
        queries.removed_lines(spark, sample_data),
        query_documents(sample_data, REMOVED_LINES_SQL),
    )
