"""Test the size thresholds for broadcast joins."""

import pytest
from pyspark.sql.functions import lit

from ridetide.llm import execution


@pytest.mark.parametrize(
    ("rows", "text_bytes", "is_broadcast"),
    [(0, 1, True), (10, 10, True), (11, 1, False), (2, 51, False)],
)
def test_broadcasts_only_within_row_and_byte_limits(
    spark, monkeypatch, capsys, rows, text_bytes, is_broadcast
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(execution, "MAX_BROADCAST_TEXT_BYTES", 100)
    right_df = spark.range(rows).withColumn("url", lit("x" * text_bytes))
    spark.range(5).join(execution.with_join_hint(right_df, "url"), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
