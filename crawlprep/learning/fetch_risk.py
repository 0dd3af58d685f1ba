"""Predict which fetches will fail validation, using features available before fetching."""

from dataclasses import dataclass, field
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlprep.functions.text import is_blank
from crawlprep.functions.urls import domain, first_path_segment
from crawlprep.operators.enrich import with_outcome
from crawlprep.storage.workspace import Workspace

# L2 regularization: roughly the evidence a feature needs to noticeably affect a prediction.
_PRIOR_STRENGTH = 2.0
_NO_ITERATION_LIMIT = 2**31 - 1


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions. Failures tend to cluster by site, host and site section."""
    return {
        "site": F.col("site_id").cast("string"),
        "host": domain(),
        "section": first_path_segment(),
        "no_url": is_blank("url").cast("string"),
    }


def _build_hasher(num_features: int) -> FeatureHasher:
    return FeatureHasher(
        inputCols=list(_feature_columns()),
        outputCol="features",
        numFeatures=num_features,
    )


def _get_active_indices(examples_df: DataFrame) -> np.ndarray:
    """Return the sorted hashed feature indices used by at least one example."""
    indices_df = examples_df.select(
        F.explode(F.unwrap_udt("features")["indices"])
    ).distinct()
    return np.sort(indices_df.toArrow().column(0).to_numpy())


def _select_active_features(
    examples_df: DataFrame, active_indices: np.ndarray
) -> DataFrame:
    """Project ``features`` onto ``active_indices``, which must include every index in use."""
    broadcast_indices = examples_df.sparkSession.sparkContext.broadcast(active_indices)

    @F.udf(VectorUDT())
    def reindex_vector(vector: SparseVector) -> SparseVector:
        positions = broadcast_indices.value.searchsorted(vector.indices)
        return SparseVector(len(broadcast_indices.value), positions, vector.values)

    return examples_df.select(
        "label", "count", reindex_vector("features").alias("features")
    )


@dataclass(frozen=True)
class FetchRiskModel:
    """Logistic regression on hashed features; predicts the base rate unless both classes were seen.

    Features are hashed into ``n_slots`` buckets. The regression has one coefficient per index in
    ``slots``, in the same order; all other buckets have zero weight.
    """

    base_rate: float
    regression: LogisticRegressionModel | None
    n_slots: int = 0
    slots: np.ndarray | None = field(default=None, compare=False)

    @classmethod
    def fit(
        cls, fetches: DataFrame, weights: int | None = None, tolerance: float = 1e-5
    ) -> "FetchRiskModel":
        """Train on fetches labeled with ``wasted`` until the loss converges within ``tolerance``.

        Fetches with the same features and label are aggregated into one weighted example, so the
        training set scales with the number of hosts rather than fetches. ``weights`` sets the
        number of hash buckets. By default, there are enough buckets to make collisions rare and
        only active buckets get a coefficient. The others would stay 0 but still add to the
        gradient sent to the driver on every iteration.
        """
        feature_cols = [
            column.alias(name) for name, column in _feature_columns().items()
        ]
        label = F.col("wasted").cast("double").alias("label")
        with Workspace(fetches.sparkSession, "fetch-risk") as workspace:
            examples_df = workspace.save(fetches.groupBy(*feature_cols, label).count())
            example_count, fetch_count, wasted_count = examples_df.agg(
                F.count("*"),
                F.zeroifnull(F.sum("count")),
                F.zeroifnull(F.sum(F.col("count") * F.col("label"))),
            ).first()
            base_rate = (wasted_count + 1) / (fetch_count + 2)
            if not 0 < wasted_count < fetch_count:
                return cls(base_rate, None)
            estimator = LogisticRegression(
                weightCol="count",
                regParam=_PRIOR_STRENGTH / fetch_count,
                standardization=False,
                maxIter=_NO_ITERATION_LIMIT,
                tol=tolerance,
            )
            num_features = weights or max(2**14, 2 ** (8 * example_count).bit_length())
            hashed_df = _build_hasher(num_features).transform(examples_df)
            active_indices = (
                np.arange(weights) if weights else _get_active_indices(hashed_df)
            )
            return cls(
                base_rate,
                estimator.fit(_select_active_features(hashed_df, active_indices)),
                num_features,
                active_indices,
            )

    def score(self, fetches: DataFrame) -> DataFrame:
        """Add ``risk``, a probability from 0 to 1, using only ``url`` and ``site_id``."""
        if self.regression is None:
            return fetches.withColumn("risk", F.lit(self.base_rate))
        features_df = fetches.select(
            F.struct("*").alias("fetch"),
            *[column.alias(name) for name, column in _feature_columns().items()]
        )
        # Broadcast the coefficients rather than the model. Its training summary references the
        # SparkSession, which cannot be serialized once it has observed metrics.
        sc = fetches.sparkSession.sparkContext
        broadcast_weights = sc.broadcast(
            (self.slots, self.regression.coefficients.toArray())
        )

        @F.arrow_udf("double")
        def sparse_dot_product(indices: pa.Array, values: pa.Array) -> pa.Array:
            (active_indices, weights), flat_indices = (
                broadcast_weights.value,
                indices.flatten().to_numpy(),
            )
            positions = active_indices.searchsorted(flat_indices).clip(
                max=len(active_indices) - 1
            )
            terms = (
                np.where(
                    active_indices[positions] == flat_indices, weights[positions], 0
                )
                * values.flatten().to_numpy()
            )
            row_ids = np.repeat(
                np.arange(len(indices)), indices.value_lengths().to_numpy()
            )
            return pa.array(np.bincount(row_ids, terms, len(indices)), pa.float64())

        features = F.unwrap_udt("features")
        margin = (
            sparse_dot_product(features["indices"], features["values"])
            + self.regression.intercept
        )
        hashed_df = _build_hasher(self.n_slots).transform(features_df)
        return hashed_df.select(
            "fetch.*", F.round(1 / (1 + F.exp(-margin)), 6).alias("risk")
        )


def backtest_fetch_risk(fetches: DataFrame, cutoff: date) -> DataFrame:
    """Train on fetches before ``cutoff``; return scores and labels for those on or after it."""
    labeled_df = with_outcome(fetches).withColumn("wasted", ~F.col("is_valid"))
    model = FetchRiskModel.fit(labeled_df.filter(F.col("fetch_date") < cutoff))
    test_df = labeled_df.filter(F.col("fetch_date") >= cutoff)
    output_cols = ("doc_id", "url", "fetch_timestamp", "wasted")
    return model.score(test_df.select(*output_cols, "site_id")).select(
        *output_cols, "risk"
    )
