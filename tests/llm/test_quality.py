"""Tests for the quality rules against hand-computed values and the reference SQL."""

import pyarrow as pa
import pytest

from scorewright.llm import queries, queries_sql
from scorewright.llm.quality import (
    QUALITY_METRICS,
    QualityRules,
    clean_documents,
    evaluate_quality,
)
from scorewright.operators import lookup
from tests import made_up
from tests.comparison import assert_matches_sql
from tests.llm import corpora
from tests.llm.corpora import generate_text

NOTICE = generate_text("notice", 90)


def site_rows():
    """Build pages with boilerplate lines, plus many duplicates of one text.

    The same footer line appears on many pages of one host but only a few of another.
    """
    rows = [
        (doc_id, f"{generate_text(doc_id, 60)}\n\nPAGE  {doc_id} of the shop\r", "shop")
        for doc_id in range(10)
    ]
    rows += [
        (doc_id, f"Page 1 of the shop\n{generate_text(doc_id, 60)}", "blog")
        for doc_id in range(10, 14)
    ]
    rows += [
        (doc_id, f"{NOTICE}\n{generate_text(doc_id, 10 * doc_id - 140)}", None)
        for doc_id in range(20, 26)
    ]
    return rows + [
        (doc_id, generate_text("copied", 70), "shop") for doc_id in range(30, 50)
    ]


def test_metrics_match_hand_computed_values(spark):
    text = "a b c d\n \n \na b c d\n#é|\x0bb c d a b c d\na b c d "
    (row,) = (
        evaluate_quality(corpora.table(spark, [(1, text)]))
        .select(*QUALITY_METRICS)
        .collect()
    )
    assert row == (20, 22, 2, 1, 19)


@pytest.mark.parametrize("max_broadcast_rows", [1000, -1], ids=["broadcast", "salted"])
def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rows = site_rows() + corpora.EDGE_CASE_ROWS
    docs = corpora.table(spark, rows)
    cleaned = clean_documents(docs)

    expected = [
        (doc_id, f"{generate_text(doc_id, 60)}\n", "shop") for doc_id in range(10)
    ]
    expected += [
        (doc_id, generate_text(doc_id, 10 * doc_id - 140), None)
        for doc_id in (23, 24, 25)
    ]
    expected += rows[10:14] + rows[20:40] + corpora.EDGE_CASE_ROWS[6:-1]
    assert cleaned.columns == docs.columns
    assert corpora.sort_rows(row[:3] for row in cleaned.collect()) == corpora.sort_rows(
        expected
    )


def test_removes_lines_only_above_relative_or_absolute_frequency_limit(spark):
    rows = [
        (doc_id, f"menu {'ab'[doc_id < 6]}\n{generate_text(doc_id, 5)}")
        for doc_id in range(20)
    ]
    docs = corpora.table(spark, rows)

    def count_modified_docs(**limits):
        return (
            evaluate_quality(docs, QualityRules(**limits))
            .where("n_removed_words > 0")
            .count()
        )

    assert count_modified_docs(max_line_share=0.3) == 14
    assert count_modified_docs(max_line_share=0.9, max_line_docs=5) == 20


def test_quality_query_matches_sql(spark, medium_dir):
    actual = queries.quality_verdicts(spark, medium_dir)
    assert_matches_sql(actual, queries_sql.QUALITY_VERDICTS, medium_dir)


@pytest.mark.parametrize(
    "rows", [site_rows() + corpora.EDGE_CASE_ROWS, []], ids=["odd", "empty"]
)
def test_quality_query_matches_sql_on_edge_cases(spark, tmp_path, rows):
    documents = made_up.table(
        rows, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )
    data_dir = made_up.write_tables(tmp_path, {"documents": documents})
    actual = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(actual, queries_sql.QUALITY_VERDICTS, data_dir)
