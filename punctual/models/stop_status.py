"""Impute missing stop status with a model trained on the vehicles that report it."""

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from punctual.operators.runs import status_by_distance
from punctual.schemas import STOP_STATUSES
from punctual.scratch import checkpoint

# Cap on stop distances, as larger values add no signal. Also used when that side has no stop.
_FAR_M = 400
_TREE_PARAMS = {"maxDepth": 5, "maxBins": 128, "minInstancesPerNode": 10, "seed": 0}


def predict_status(pings_with_distances: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the status of pings from `cutoff` on, using a decision tree trained on earlier ones.

    The only features are `from_prev_m` and `to_next_m`, so the tree learns the distances at which
    the fleet switches status. Falls back to `status_by_distance` if there are no training labels.
    """
    statuses_sql = f"array{STOP_STATUSES}"
    is_test = col("received_at") >= cutoff
    pings = checkpoint(
        pings_with_distances.filter(
            is_test | col("current_status").isin(*STOP_STATUSES)
        ).selectExpr(
            "ping_id",
            "received_at",
            f"least(from_prev_m, {_FAR_M}) AS from_prev_m",
            f"least(to_next_m, {_FAR_M}) AS to_next_m",
            f"int(nullif(array_position({statuses_sql}, current_status), 0)) - 1 AS label",
        )
    ).withColumn("features", array_to_vector(array("from_prev_m", "to_next_m")))

    train_df = pings.filter(~is_test)
    test_df = pings.filter(is_test)
    if train_df.isEmpty():
        predicted = status_by_distance()
    else:
        test_df = (
            DecisionTreeClassifier(**_TREE_PARAMS).fit(train_df).transform(test_df)
        )
        predicted = expr(f"{statuses_sql}[int(prediction)]")
    return test_df.select(
        "ping_id",
        expr(f"get({statuses_sql}, label) AS reported_status"),
        predicted.alias("predicted_status"),
    )
