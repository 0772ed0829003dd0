"""Find learners with similar sets of missed words, for forming practice groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.lanes import SYNONYM
from lessonlens.operators.frames import filter_not_null
from lessonlens.operators.neighbours import find_nearest_sets
from lessonlens.sources.inputs import read_inputs


def find_similar_learners(log: DataFrame, k: int = 5, min_words: int = 5) -> DataFrame:
    """Find up to ``k`` nearest neighbours per learner with at least ``min_words`` missed words.

    The search is approximate, but ``similarity`` is the exact Jaccard index of the missed words.
    """
    misses = filter_not_null(log, "user_id", "headword").filter(~F.col("is_correct"))
    set_members = misses.select("user_id", F.xxhash64(SYNONYM.item_key())).toDF(
        "id", "item"
    )
    neighbours = find_nearest_sets(set_members.distinct(), k, min_words)
    return neighbours.toDF("user_id", "neighbour_id", "similarity")


def approx_similar_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five approximate nearest neighbours per learner by missed synonym words.

    Used to form practice groups among learners with at least five missed words. ``similarity``
    is the Jaccard index (intersection over union) of the two learners' missed words.
    """
    return find_similar_learners(read_inputs(spark, data_dir).log(SYNONYM))
