"""Predict recorded sex from given names to detect data entry errors.

The model is a table of counts per name feature (``cue``): the first given name, its suffixes, and the
second given name. A score starts at 0.5 and is updated from the least to the most specific feature,
using each estimate as the prior for the next. Common names are thus scored on their own counts, while
misspelled or unseen names back off to their suffixes. The table grows with the vocabulary, so it is
joined and never collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.functions.names import UNKNOWN_NAME, first_name
from chartfold.functions.text import fold
from chartfold.matching.matcher import held_out
from chartfold.operators.skew import look_up, salted_join
from chartfold.sources.tables import write_parquet

FEMALE_SCORE_THRESHOLD = 0.9
MALE_SCORE_THRESHOLD = 0.1

# Ordered from least to most specific. Second names are looked up in the first-name counts.
_NAME_FEATURES = (
    "'ending ' || right(folded, 1)",
    "'ending ' || right(folded, 2)",
    "'ending ' || right(folded, 3)",
    "'ending ' || right(folded, 4)",
    "'name ' || second",
    "'name ' || folded",
    "'spelling ' || first",
)
# Weight of the prior from the less specific features, as a pseudo-count of persons.
_PRIOR_WEIGHT = 1.0


def prepare_sex_model_dataset(masters: DataFrame) -> DataFrame:
    """Return the Gold persons with a given name, each assigned a ``role``: ``unlabelled``, ``test`` or ``train``."""
    role = (
        F.when(F.isnull("sexe"), "unlabelled")
        .when(held_out(F.col("patient_id")), "test")
        .otherwise("train")
    )
    return masters.filter(F.col("prenoms") != F.lit([UNKNOWN_NAME])).select(
        "patient_id",
        "sexe",
        role.alias("role"),
        first_name(F.col("prenoms")).alias("first"),
        fold(F.get("prenoms", 1)).alias("second"),
    )


def _with_name_features(names: DataFrame) -> DataFrame:
    return names.withColumn("folded", fold(F.col("first"))).withColumn(
        "cues", F.expr(f"array({', '.join(_NAME_FEATURES)})")
    )


def train_sex_model(persons: DataFrame, path: str) -> None:
    """Count women and total persons per name feature in the training set, and save the counts."""
    name_counts = (
        persons.filter("role = 'train'")
        .groupBy("first", F.lit(None).cast("string").alias("second"))
        .agg(F.expr("count_if(sexe = 'F') AS women"), F.count("*").alias("persons"))
    )
    features = _with_name_features(name_counts).withColumn(
        "cue", F.explode(F.array_distinct(F.array_compact("cues")))
    )
    write_parquet(
        features.groupBy("cue").agg(
            F.sum("women").alias("women"), F.sum("persons").alias("persons")
        ),
        path,
    )


def score_sexes(persons: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``female_score`` and set ``suspect`` where it strongly contradicts the recorded sex."""
    names = _with_name_features(persons.select("first", "second").distinct())
    features = names.select(
        "first", "second", F.posexplode("cues").alias("level", "cue")
    )
    counts = F.sort_array(
        F.collect_list(
            F.when(F.isnotnull("persons"), F.struct("level", "women", "persons"))
        )
    )
    score = F.aggregate(
        counts,
        F.lit(0.5),
        lambda prior, feature: (feature.women + _PRIOR_WEIGHT * prior)
        / (feature.persons + _PRIOR_WEIGHT),
    )
    model = persons.sparkSession.read.parquet(path)
    scores = (
        look_up(features, model, ["cue"])
        .groupBy("first", "second")
        .agg(score.alias("female_score"))
    )
    is_suspect = F.expr(
        f"sexe = 'H' AND female_score > {FEMALE_SCORE_THRESHOLD} OR sexe = 'F' AND female_score < {MALE_SCORE_THRESHOLD}"
    )
    return salted_join(persons, scores, ["first", "second"]).select(
        "patient_id",
        "sexe",
        "role",
        "female_score",
        is_suspect.eqNullSafe(True).alias("suspect"),
    )


def evaluate_sex_model(scored: DataFrame) -> DataFrame:
    """Compute accuracy and the number of suspect records per ``role``, for persons with a recorded sex."""
    return (
        scored.filter("sexe IS NOT NULL")
        .groupBy("role")
        .agg(
            F.count("*").alias("persons"),
            F.expr("avg(int((female_score >= 0.5) = (sexe = 'F'))) AS accuracy"),
            F.count_if("suspect").alias("suspects"),
        )
    )
