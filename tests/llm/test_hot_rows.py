"""Data skew tests: a hot key that accounts for half of a table must not be processed by a single task."""

import pytest
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
)

from earlyrisk.llm.line_dedup import remove_boilerplate_lines
from earlyrisk.llm.simhash import near_duplicate_groups
from earlyrisk.llm.span_dedup import remove_repeated_spans
from earlyrisk.session import materialize
from tests.llm.corpus import make_documents_df, make_prose
from tests.support import MANY_PARTITIONS_CONF, session_options

COPIES = 2000

# AQE skew join thresholds, scaled down for the small test dataset.
TINY_PARTITIONS_CONF = {
    **MANY_PARTITIONS_CONF,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}

OPERATORS = {
    "lines": remove_boilerplate_lines,
    "lines_sparing_a_copy": lambda docs: remove_boilerplate_lines(
        docs, spare_first_copy=True
    ),
    "spans": remove_repeated_spans,
    "simhash": near_duplicate_groups,
}


@pytest.fixture(scope="module")
def half_one_row(spark):
    """Skewed table in which half the rows are duplicates with a null id, differing only in a pass-through column."""
    rows = [
        *[(doc_id, f"page {doc_id}") for doc_id in range(COPIES)],
        *[(None, make_prose(1))] * COPIES,
    ]
    extra_cols = {
        "source": lit("site"),
        "note": sha2(monotonically_increasing_id().cast("string"), 512),
    }
    return materialize(
        make_documents_df(spark, rows, partitions=8).withColumns(extra_cols)
    )


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_final_join_spreads_hot_key_across_partitions(spark, half_one_row, operator):
    with session_options(spark, TINY_PARTITIONS_CONF):
        partition_ids = (
            operator(half_one_row)
            .withColumn("task", spark_partition_id())
            .toPandas()["task"]
        )
    assert (
        len(partition_ids) == 2 * COPIES
        and partition_ids.value_counts().max() < COPIES / 2
    )
