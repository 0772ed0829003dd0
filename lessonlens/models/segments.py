"""Learner segmentation by accuracy, practice volume and response time."""

import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.measures import accuracy_where
from lessonlens.operators.frames import filter_not_null
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.scratch import materialize

FEATURES = ("accuracy_rate", "log_attempts", "mean_log_response")

# k-means can converge to a poor local optimum. Restart it while the within-cluster share of the
# total variance exceeds this ratio, and keep the lowest-cost model.
_ACCEPTABLE_COST_RATIO = 0.48
_MAX_STARTS = 6


def build_learner_features(answers: DataFrame) -> DataFrame:
    """Aggregate features per learner over answers with a positive response time."""
    learners = (
        filter_not_null(answers, "user_id")
        .filter(F.col("response_ms") > 0)
        .groupBy("user_id")
    )
    return learners.agg(
        accuracy_where().alias("accuracy_rate"),
        F.log(F.count("*")).alias("log_attempts"),
        F.avg(F.log("response_ms")).alias("mean_log_response"),
    )


def segment_learners(answers: DataFrame, segments: int = 5) -> DataFrame:
    """Return each learner's features and ``segment``, using k-means on standardised features.

    Segments are numbered from 0 by ascending mean accuracy. If no run reaches an acceptable
    within-cluster variance, the lowest-cost result is returned with a warning.
    """
    learners = materialize(build_learner_features(answers), "learners")
    means, stddevs = learners.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURES, means, stddevs)
        if (stddev or 0) > 1e-12
    ]
    if not standardised:
        return learners.withColumn("segment", F.lit(0))

    points = learners.withColumn("features", array_to_vector(F.array(*standardised)))
    model = _fit_best_kmeans(
        points, segments, variance=learners.count() * len(standardised)
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[F.col("prediction")].alias("segment")
    return model.transform(points).select(*learners.columns, segment)


def learner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all learners into five segments.

    Returns one row per learner with the three clustering features: accuracy, log answer count
    and mean log response time.
    """
    return segment_learners(read_inputs(spark, data_dir).answers())


def _fit_best_kmeans(points: DataFrame, segments: int, variance: float) -> KMeansModel:
    models = []
    for seed in range(_MAX_STARTS):
        models.append(KMeans(k=segments, seed=seed, maxIter=100, tol=0.005).fit(points))
        if models[-1].summary.trainingCost <= _ACCEPTABLE_COST_RATIO * variance:
            break
    else:
        reason = f"leave over {_ACCEPTABLE_COST_RATIO:.0%} of the variance within the segments"
        warnings.warn(f"All {_MAX_STARTS} starts of k-means {reason}", stacklevel=3)
    return min(models, key=lambda model: model.summary.trainingCost)
