"""Tests for joining annotations back to their documents."""

import pytest
from pyspark.sql import functions as F

from lateflow.llm.documents import KEY, annotate, select_with_key
from lateflow.sources.scratch import materialize
from tests.builders import session_settings
from tests.llm.corpus import make_documents, sort_rows


@pytest.mark.parametrize(("values", "is_broadcast"), [(10, True), (500_000, False)])
def test_annotations_are_broadcast_based_on_uncompressed_size(
    spark, capsys, values, is_broadcast
):
    docs = make_documents(spark, [(1, "found"), (2, "clean")])
    annotations = materialize(
        select_with_key(docs)
        .filter("doc = 1")
        .select(*KEY, F.array_repeat("doc", values).alias("values"))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        annotated = annotate(
            docs,
            annotations,
            lambda annotation: {"n": F.array_size(annotation["values"])},
        ).select("doc_id", "n")
        assert sort_rows(annotated.collect()) == [(1, values), (2, None)]
        annotated.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
