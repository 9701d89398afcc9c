"""Logistic regression that predicts whether two entities are the same person, trained on clerk-reviewed pairs.

All features are binary and symmetric, so training pairs fall into a bounded set of patterns.
Spark counts the patterns and the regression is fitted on those counts, which makes the fit
deterministic and its cost independent of the number of labelled pairs.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartfold.matching.evidence import (
    compare_pairs,
    build_number_evidence,
    normalize_reviewed_pairs,
)
from chartfold.operators.skew import salted_join
from chartfold.sources.scratch import materialize
from chartfold.sources.tables import create_local_table, write_parquet


def _within_one_edit_sql(left: str, right: str) -> str:
    """Return SQL that checks whether two strings differ by at most one edit or by a swap of two characters."""
    same_letters = f"sort_array(split({left}, '')) = sort_array(split({right}, ''))"
    return f"CASE levenshtein({left}, {right}, 2) WHEN 0 THEN true WHEN 1 THEN true WHEN 2 THEN {same_letters} END"


_FEATURE_INPUTS = {
    "family_a": "profile_a.family",
    "family_b": "profile_b.family",
    "given_a": "get(profile_a.names, 0)",
    "given_b": "get(profile_b.names, 0)",
    "birth_a": "profile_a.birth",
    "birth_b": "profile_b.birth",
    "swapped": "family_a = given_b AND family_b = given_a",
    "close_family": """array_contains(agreed, 'family') OR swapped OR levenshtein(family_a, family_b, 2) >= 0
                       OR contains(family_a, family_b) OR contains(family_b, family_a)""",
    "close_given": f"""array_contains(agreed, 'given') OR swapped OR {_within_one_edit_sql("given_a", "given_b")}
                       OR contains(given_a, given_b) OR contains(given_b, given_a)
                       OR array_contains(profile_a.names, given_b) OR array_contains(profile_b.names, given_a)""",
    "close_birth": f"array_contains(agreed, 'birth') OR {_within_one_edit_sql('birth_a', 'birth_b')}",
}

_AGREEMENT_FEATURES = (
    *(
        f"array_contains(agreed, '{trait}')"
        for trait in ("family", "given", "birth", "sex")
    ),
    *(
        f"array_contains(agreed, '{trait}')"
        for trait in ("national_id", "contact", "address")
    ),
    "close_family",
    "close_given",
    "close_birth",
    "close_family AND close_given AND close_birth",
    "close_given AND close_birth",
    "close_family AND (close_given OR given_a IS NULL OR given_b IS NULL) AND close_birth",
    "close_family AND close_given AND (close_birth OR birth_a IS NULL OR birth_b IS NULL)",
    "close_given AND arrays_overlap(agreed, array('national_id', 'contact', 'address'))",
    "levenshtein(given_a, given_b, 2) >= 0",
    "size(array_intersect(profile_a.names, profile_b.names)) > 1",
    "levenshtein(birth_a, birth_b, 2) >= 0",
    "profile_a.death = profile_b.death",
)
_DISAGREEMENT_FEATURES = (
    "profile_a.sex != profile_b.sex",
    "profile_a.death != profile_b.death",
    "profile_a.names != profile_b.names",
    """size(array_except(profile_a.names, profile_b.names)) > 0
       AND size(array_except(profile_b.names, profile_a.names)) > 0""",
)
_CONTEXT_FEATURES = (
    "swapped",
    "family_a IS NULL OR family_b IS NULL",
    "given_a IS NULL OR given_b IS NULL",
    "birth_a IS NULL OR birth_b IS NULL",
)
_FEATURES = (*_AGREEMENT_FEATURES, *_DISAGREEMENT_FEATURES, *_CONTEXT_FEATURES)

# Strength of the ridge (L2) penalty, in units of labelled pairs.
_REGULARIZATION_STRENGTH = 1.0


def held_out(number: Column) -> Column:
    """Check whether a patient number is in the 20% held out for model evaluation."""
    return number % 5 == 0


def with_split_role(pairs: DataFrame) -> DataFrame:
    """Add each reviewed pair's ``role``: ``pending`` if unlabelled, otherwise ``test`` or ``train``."""
    role = (
        F.when(F.isnull("same_person"), "pending")
        .when(held_out(F.col("a")), "test")
        .otherwise("train")
    )
    return pairs.withColumn("role", role)


def build_pair_features(compared: DataFrame) -> DataFrame:
    """Return ``a``, ``b`` and the binary feature array ``pattern`` for the output of ``compare_pairs``."""
    feature_inputs = compared.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in _FEATURE_INPUTS.items()]
    )
    pattern = ", ".join(f"if({feature}, 1, 0)" for feature in _FEATURES)
    return feature_inputs.selectExpr("a", "b", f"array({pattern}) AS pattern")


def train_matcher(labelled_pairs: DataFrame, path: str) -> None:
    """Fit the model to rows with a ``pattern`` and a ``same_person`` label, and save it."""
    # Add one full agreement and one full disagreement so the fit is defined even if a class has no examples.
    synthetic_rows = [
        ([int(feature in _AGREEMENT_FEATURES) for feature in _FEATURES], True, 1),
        ([int(feature in _DISAGREEMENT_FEATURES) for feature in _FEATURES], False, 1),
    ]
    synthetic_df = create_local_table(
        labelled_pairs.sparkSession,
        synthetic_rows,
        "pattern array<int>, same_person boolean, count bigint",
    )
    counts = (
        labelled_pairs.groupBy("pattern", "same_person").count().union(synthetic_df)
    )
    # A fixed summation order makes the coefficients bit-for-bit reproducible.
    counts = materialize(
        counts.repartition(1).sortWithinPartitions(*counts.columns), "patterns"
    )
    total_weight = counts.agg(F.sum("count")).first()[0]
    examples = counts.select(
        array_to_vector(F.col("pattern")).alias("features"),
        F.col("same_person").cast("double").alias("label"),
        "count",
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION_STRENGTH / total_weight,
        standardization=False,
        tol=1e-4,
    )
    regression.fit(examples).write().overwrite().save(path)


def score_pairs(features: DataFrame, path: str) -> DataFrame:
    """Replace ``pattern`` with ``score``, the match probability predicted by the saved model."""
    vectors = features.withColumn("features", array_to_vector(F.col("pattern")))
    scored = LogisticRegressionModel.load(path).transform(vectors)
    return scored.select(
        *features.drop("pattern").columns,
        vector_to_array(F.col("probability"))[1].alias("score"),
    )


def evaluate_matcher(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC, plus precision and recall at a 0.5 threshold, for each labelled ``role``.

    The ROC curve is computed over distinct scores, of which there is at most one per pattern.
    """
    counts_by_score = (
        scored.filter("same_person IS NOT NULL")
        .groupBy("role", "score")
        .agg(
            F.expr("count_if(same_person) AS matches"),
            F.expr("count_if(NOT same_person) AS others"),
        )
    )
    negatives_below = (
        F.sum("others").over(Window.partitionBy("role").orderBy("score"))
        - F.col("others") / 2
    )
    return (
        counts_by_score.withColumns(
            {"beaten": negatives_below, "accepted": (F.col("score") >= 0.5).cast("int")}
        )
        .groupBy("role")
        .agg(
            F.expr("sum(matches + others) AS pairs"),
            F.expr(
                "try_divide(sum(matches * beaten), double(sum(matches)) * sum(others)) AS roc_auc"
            ),
            F.expr(
                "try_divide(sum(accepted * matches), sum(accepted * (matches + others))) AS precision"
            ),
            F.expr("try_divide(sum(accepted * matches), sum(matches)) AS recall"),
        )
    )


def train_and_evaluate_matcher(
    reviewed: DataFrame,
    patients: DataFrame,
    output_dir: str,
    values: DataFrame | None = None,
) -> DataFrame:
    """Train the matcher, save it to ``model``, score all reviewed pairs and write metrics to ``quality``.

    Pass ``values`` to supply the trait values to compare when more than the record traits are available.
    """
    pairs = with_split_role(normalize_reviewed_pairs(reviewed))
    features = materialize(
        build_pair_features(
            compare_pairs(pairs, build_number_evidence(patients, pairs, values))
        ),
        "features",
    )
    examples = salted_join(pairs, features, ["a", "b"], "inner")
    train_matcher(examples.filter("role = 'train'"), f"{output_dir}/model")
    scored = write_parquet(
        score_pairs(examples, f"{output_dir}/model"), f"{output_dir}/reviewed_scores"
    )
    write_parquet(evaluate_matcher(scored), f"{output_dir}/quality")
    return scored
