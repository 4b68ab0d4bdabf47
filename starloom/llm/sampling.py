"""Bounded, repeatable samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_features(
    texts: DataFrame, labels: DataFrame, rows_per_label: int, features: Callable[[str], tuple[np.ndarray, np.ndarray]]
) -> list[tuple[object, np.ndarray, np.ndarray]]:
    """Features of up to ``rows_per_label`` texts of every label: (label, slots, counts) tuples.

    ``texts`` has columns id and text; ``labels`` has id and label. Ids are
    taken in the order of a hash, so the choice does not depend on how the
    tables are stored. Only the sample's features reach the Spark driver.
    """
    order = F.xxhash64("id"), F.col("id")
    chosen = labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
    # The first rows of a label are among the first of its groups, so the last window gets a bounded number of rows.
    for groups in (["label", F.pmod(F.xxhash64("id"), F.lit(64))], ["label"]):
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= rows_per_label)

    def extracted(batches):
        for batch in batches:
            pairs = [features(t) for t in batch["text"]]
            yield pd.DataFrame(
                {"id": batch["id"], "label": batch["label"], "slots": [p[0] for p in pairs], "counts": [p[1] for p in pairs]}
            )

    # The sample's size is bounded by the number of labels, so it can be sent to every task.
    rows = texts.dropna().join(F.broadcast(chosen.select("id", "label")), "id").dropDuplicates(["id"])
    kind = dict(rows.dtypes)
    schema = f"id {kind['id']}, label {kind['label']}, slots array<int>, counts array<int>"
    rows = rows.select("id", "label", "text").mapInPandas(extracted, schema).toPandas().sort_values("id")
    return list(zip(rows["label"], rows["slots"], rows["counts"], strict=True))
