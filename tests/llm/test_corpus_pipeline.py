"""All documents are made up for the tests."""

from corpus_pipeline import without_copies, without_near_copies
from tests.llm.conftest import prose


def _kept(spark, stage, rows):
    numbered = [(*row, n) for n, row in enumerate(rows)]
    docs = spark.createDataFrame(numbered, "doc_id long, text string, row_number long").repartition(3)
    return sorted(r.row_number for r in stage(spark, docs, "").collect())


def test_a_table_delivered_twice_keeps_each_document_once(spark):
    rows = [(2, "one text"), (1, "one text"), (3, "other"), (None, "other"), (None, "third")]
    assert _kept(spark, without_copies, rows * 2) == [1, 2, 4]


def test_near_copies_go_by_row_and_not_by_id(spark):
    long = prose(3, 400)
    rows = [(1, long), (2, long + " mill"), (2, prose(4, 400)), (None, long + " road"), (None, prose(5, 400))]
    assert _kept(spark, without_near_copies, rows) == [0, 2, 4]
