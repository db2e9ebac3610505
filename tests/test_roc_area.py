"""Tests for the exact ROC AUC, computed by combining partial results from score ranges."""

import pytest

from earlyrisk.operators import ranking
from earlyrisk.operators.metrics import roc_auc
from tests.support import assert_same_rows, pairwise_auc, session_options


def test_roc_auc_combines_batches_and_partitions_without_materializing_scores(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda *_: pytest.fail("Every distinct score was stored"),
    )
    df = spark.range(3000).selectExpr(
        "id % 3 as g",
        "if(id % 11 = 0, null, pmod(hash(id), 400) + 90 * (id % 2)) as s",
        "int(id % 2) as y",
    )
    expected = [
        (
            group,
            int(group_pdf["y"].sum()),
            int((1 - group_pdf["y"]).sum()),
            pairwise_auc(group_pdf["y"], group_pdf["s"]),
        )
        for group, group_pdf in df.dropna().toPandas().groupby("g")
    ]
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        assert_same_rows(roc_auc(df, ["g"], "s", "y").collect(), expected)


def test_roc_auc_without_group_columns_returns_single_row(spark):
    df = spark.range(4).selectExpr("id as s", "int(id % 2) as y")
    assert roc_auc(df, [], "s", "y").collect() == [(2, 2, 0.75)]
