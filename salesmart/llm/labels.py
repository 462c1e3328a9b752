"""Prepare quality labels for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def average_labels_by_id(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return the mean ``label`` for each ``id``.

    A label is 0 for a bad document and 1 for a good one. Rows with any other label or a null id
    are ignored.
    """
    rows = labels.select(F.col(id_col), F.col(label_col).cast("double")).toDF(
        "id", "label"
    )
    valid_rows = rows.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    return valid_rows.groupBy("id").agg(F.avg("label").alias("label"))
