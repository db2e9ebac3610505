"""Balance the training set by oversampling the minority class with synthetic enrolments (SMOTE; Chawla et al., 2002)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, get, lit, pmod, size, struct

from earlyrisk.columns import ID_COL, LABEL_COL, NUMERIC_PREDICTORS, PREDICTORS
from earlyrisk.operators.neighbours import find_approx_neighbours
from earlyrisk.operators.ranking import with_row_numbers
from earlyrisk.operators.sampling import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    draw,
    with_stratified_split,
)
from earlyrisk.operators.scaling import Standardiser
from earlyrisk.plans.enrolments import build_labelled_features
from earlyrisk.session import materialize, releases_scratch
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source
from earlyrisk.sources.store import TableStore

N_NEIGHBOURS = 5
SYNTHETIC_COL = "synthetic"


@releases_scratch
def smote_training_set(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a training set in which the minority class is oversampled to the size of the majority class.

    Each synthetic row is interpolated a random fraction ``gap`` of the way from a minority-class
    training row, ``base_id``, to one of its five nearest neighbours, ``neighbour_id``. Writes the tables
    ``balanced_training_set`` and ``test_set`` (which is not resampled) and returns their union.
    """
    features_df = materialize(
        build_labelled_features(Catalog(spark, source), settings, [ID_COL, *PREDICTORS])
    )
    split_df = with_stratified_split(
        features_df, LABEL_COL, ID_COL, settings.test_pct, settings.seed
    ).selectExpr(
        ID_COL,
        LABEL_COL,
        SPLIT_COLUMN,
        "string(null) as base_id",
        "string(null) as neighbour_id",
        "double(null) as gap",
        *[
            f"double({name}) as {name}" if name in NUMERIC_PREDICTORS else name
            for name in PREDICTORS
        ],
    )
    train_df = split_df.filter(col(SPLIT_COLUMN) == TRAIN)
    with TableStore(spark, output).commit() as commit:
        balanced_df = commit.replace(
            "balanced_training_set",
            train_df.unionByName(_generate_synthetic_rows(train_df, settings.seed)),
        )
        return balanced_df.union(
            commit.replace("test_set", split_df.filter(col(SPLIT_COLUMN) == TEST))
        )


def _generate_synthetic_rows(train_df: DataFrame, seed: int) -> DataFrame:
    """Generate enough minority-class rows to balance the classes.

    Base rows are assigned round-robin. Returns no rows if the minority class has fewer than two.
    """
    class_counts = {0: 0, 1: 0} | dict(train_df.groupBy(LABEL_COL).count().collect())
    minority_label = min(class_counts, key=class_counts.get)
    n_synthetic = abs(class_counts[0] - class_counts[1])
    if class_counts[minority_label] < 2 or not n_synthetic:
        return train_df.limit(0)

    minority_df = train_df.filter(col(LABEL_COL) == minority_label)
    scaled_features = Standardiser.fit(train_df, NUMERIC_PREDICTORS).scores()
    neighbours_df = find_approx_neighbours(
        minority_df.select(col(ID_COL).alias("id"), scaled_features.alias("point")),
        N_NEIGHBOURS,
        seed,
    )
    bases_df = with_row_numbers(
        minority_df.withColumn("draw", draw(seed, LABEL_COL, ID_COL)),
        [LABEL_COL],
        ["draw", ID_COL],
    )
    neighbour_features_df = minority_df.select(
        col(ID_COL).alias("neighbour_id"), struct(*NUMERIC_PREDICTORS).alias("other")
    )
    round_robin_expr = f"id % {class_counts[minority_label]} + 1 as row_number"
    sequence_df = train_df.sparkSession.range(n_synthetic).selectExpr(
        "id + 1 as number", round_robin_expr
    )
    synthetic_columns = {
        ID_COL: concat(lit(f"{SYNTHETIC_COL}_"), "number"),
        SPLIT_COLUMN: lit(SYNTHETIC_COL),
        "base_id": col(ID_COL),
        "neighbour_id": get(
            "neighbours", pmod(draw(seed, "number"), size("neighbours")).cast("int")
        ),
        "gap": pmod(draw(seed, "number", ID_COL), lit(2**53)) / 2**53,
    }
    interpolated_columns = {
        name: expr(f"coalesce({name} + gap * (other.{name} - {name}), {name})")
        for name in NUMERIC_PREDICTORS
    }
    return (
        sequence_df.join(
            bases_df.join(neighbours_df.withColumnRenamed("id", ID_COL), ID_COL),
            "row_number",
        )
        .withColumns(synthetic_columns)
        .join(neighbour_features_df, "neighbour_id")
        .withColumns(interpolated_columns)
        .select(*train_df.columns)
    )
