"""Customer segmentation by order count, mean price and mean quantity."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.windows import order_count

FEATURE_COLUMNS = ("order_count", "mean_price", "mean_quantity")
SEGMENTATION_SCHEMA = (
    "means array<double>, scales array<double>, centres array<array<double>>"
)


def build_customer_features(orders: DataFrame) -> DataFrame:
    """Compute the order count and mean absolute price and quantity for each customer."""

    def mean_abs(value: Column) -> Column:
        return F.sum(F.abs(value)).cast("double") / F.count("*")

    return orders.groupBy("customer_id").agg(
        order_count(),
        mean_abs(F.col("price")).alias("mean_price"),
        mean_abs(F.col("quantity").cast("double")).alias("mean_quantity"),
    )


@dataclass(frozen=True)
class SegmentationModel:
    """Feature scaling parameters and cluster centres used to assign customers to segments."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, features_df: DataFrame, n_segments: int = 5, seed: int = 1
    ) -> SegmentationModel:
        """Standardise the log-transformed features across all customers and fit k-means."""
        log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
        scales = [
            F.when(F.max(x) > F.min(x), 1 / F.stddev_pop(x)).otherwise(0.0)
            for x in log_features
        ]
        n_customers, *scaling = features_df.agg(
            F.count("*"), F.array(*map(F.avg, log_features)), F.array(*scales)
        ).first()
        origin = [0.0] * len(FEATURE_COLUMNS)
        if not n_customers:
            return cls(origin, origin, [origin])
        scaled_features = F.array(*cls(*scaling, [origin]).point())
        training_df = features_df.select(
            array_to_vector(scaled_features).alias("features")
        )
        model = KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.01).fit(training_df)
        return cls(
            *scaling, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> SegmentationModel:
        """Load a model from the single-row DataFrame produced by `to_frame`."""
        return cls(**model_df.first().asDict())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame with `SEGMENTATION_SCHEMA`."""
        columns = (F.lit(values).alias(name) for name, values in asdict(self).items())
        return spark.range(1, numPartitions=1).select(*columns)

    def point(self) -> list[Column]:
        """Return expressions that log-transform and standardise the `FEATURE_COLUMNS`."""
        scaling = zip(FEATURE_COLUMNS, self.means, self.scales)
        return [(F.log1p(name) - mean) * scale for name, mean, scale in scaling]

    def segment(self) -> Column:
        """Return the zero-based index of the nearest cluster centre."""
        scaled_features = self.point()
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(scaled_features, centre))
                for centre in self.centres
            )
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
