"""Random-forest feature importances with MLlib (distributed training).

Only the importance vector - one number per feature - reaches the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forest_importances(df: DataFrame, features: Sequence[str], label: str, task: str,
                       num_trees: int, max_depth: int, subset_strategy: str,
                       seed: int) -> DataFrame:
    """Fit a random forest of ``label`` on ``features`` over all rows and return
    ``(feature, importance)`` with impurity-based importances in percent,
    largest first. ``task`` is ``regression`` or ``classification``."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    assembled = VectorAssembler(inputCols=list(features), outputCol="__features") \
        .transform(df.select(*features, F.col(label).cast("double").alias("__label")))
    params = dict(featuresCol="__features", labelCol="__label", numTrees=num_trees,
                  maxDepth=max_depth, featureSubsetStrategy=subset_strategy, seed=seed)
    if task == "regression":
        model = RandomForestRegressor(**params).fit(assembled)
    elif task == "classification":
        model = RandomForestClassifier(**params).fit(assembled)
    else:
        raise ValueError(f"unknown task {task!r}")
    weights = model.featureImportances.toArray()
    total = float(weights.sum())
    rows = [(name, float(w) / total * 100.0 if total > 0 else 0.0)
            for name, w in zip(features, weights)]
    out = df.sparkSession.createDataFrame(rows, "feature string, importance double")
    return out.orderBy(F.col("importance").desc(), "feature")
