"""Rule-based and model-based record linkage and duplicate detection."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartfold.fhir.resource import build_patient_documents, with_patient_id
from chartfold.matching import consolidation, duplicates, matcher, sex_model
from chartfold.matching.backtest import backtest
from chartfold.matching.evidence import build_number_evidence, normalize_reviewed_pairs
from chartfold.matching.weights import estimate_agreement_weights
from chartfold.operators.persons import consolidate
from chartfold.plans.exchange import fhir_load_lines
from chartfold.plans.inputs import SourceTables, output_path
from chartfold.session import run_concurrently
from chartfold.sources.layers import write_datasets
from chartfold.sources.scratch import materialize, new_scratch_path
from chartfold.sources.tables import write_lines, write_parquet


def duplicate_person_candidates(
    spark: SparkSession, folder: str, max_distance: int = 2
) -> DataFrame:
    """Find candidate duplicate pairs with the same birth date and similar names.

    Family name and first given name are compared ignoring case, accents and punctuation. One must match
    exactly and the other be within ``max_distance`` edits. All such pairs are returned.
    """
    return duplicates.find_fuzzy_name_pairs(
        SourceTables(spark, folder).masters, max_distance
    )


def duplicate_search_backtest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    distances: Iterable[int] = range(3),
) -> DataFrame:
    """Backtest duplicate detection at each edit distance, holding out the crosswalk as ground truth.

    ``recall`` and ``candidate_pairs`` show the trade-off between merges found and manual review effort.
    Writes the merges missed at the largest distance, flagging whether both persons were comparable.
    """
    tables = SourceTables(spark, folder)
    result = backtest(tables.patients, tables.crosswalk, distances)
    write_parquet(result.missed, output_path(spark, output, "reports/missed_merges"))
    return result.figures


def approx_similar_persons(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate identities across all persons, even when no field matches exactly.

    ``similarity`` is the exact Jaccard index of the name and birth date trigrams. The search uses
    MinHash, with a false negative rate of about 0.5% for pairs exactly at the ``threshold``.
    """
    return duplicates.find_similar_identity_pairs(
        SourceTables(spark, folder).masters, threshold
    )


def partner_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each partner resource to a single person by names and birth date.

    The ``outcome`` is ``matched`` for one match, ``new`` for none, or ``ambiguous`` for several.
    """
    return duplicates.match_resources(
        fhir_load_lines(spark, folder), SourceTables(spark, folder).masters
    )


def match_weights_em(
    spark: SparkSession, folder: str, iterations: int = 20
) -> DataFrame:
    """Estimate per-field agreement weights by expectation-maximization, without using review labels.

    ``m`` is the probability that a field agrees in a matching pair, and ``u`` in a non-matching pair.
    The larger ``m / u``, the stronger the evidence that agreement provides.
    """
    tables = SourceTables(spark, folder)
    pairs = normalize_reviewed_pairs(tables.raw("reviewed_pairs"))
    return estimate_agreement_weights(
        pairs, build_number_evidence(tables.patients, pairs), iterations
    )


def match_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a match classifier on manual review verdicts and score every pair submitted for review.

    20% of the verdicts are held out (``role`` is ``test``) to evaluate the saved model. The scores of
    ``pending`` pairs help prioritize manual review.
    """
    tables = SourceTables(spark, folder)
    root = output_path(spark, output, "models/matcher")
    scored = matcher.train_and_evaluate_matcher(
        tables.raw("reviewed_pairs"), tables.patients, root
    )
    return scored.select("pair_id", "role", "score")


def sex_code_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a model that predicts recorded sex from given names, and flag likely data entry errors for review.

    A person is ``suspect`` when the predicted probability of the other sex exceeds 0.9. 20% of the
    persons are held out to evaluate the saved model. No records are modified.
    """
    root = output_path(spark, output, "models/sex")
    persons = materialize(
        sex_model.prepare_sex_model_dataset(SourceTables(spark, folder).masters),
        "persons",
    )
    sex_model.train_sex_model(persons, f"{root}/model")
    scored = write_parquet(
        sex_model.score_sexes(persons, f"{root}/model"), f"{root}/scores"
    )
    write_parquet(sex_model.evaluate_sex_model(scored), f"{root}/quality")
    return scored


def probabilistic_consolidation(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    min_score: float = 0.9,
    max_variants: int = consolidation.DEFAULT_MAX_VARIANTS,
) -> DataFrame:
    """Find unmerged duplicates with a trained matcher, propose crosswalk rows and rebuild the documents.

    Writes the model, the decision for each candidate pair, the proposed rows, the documents as gzipped
    NDJSON, and model and merge quality metrics against held-out verdicts. Returns each document with
    ``absorbed_persons``, the count of Gold persons newly merged into it.

    A person whose family name and birth date counts both exceed ``max_variants`` is treated as a catch-all
    identity. Their pairs are never merged and are instead sent to manual review with that reason.
    """
    tables = SourceTables(spark, folder)
    root = output_path(spark, output, "linkage")
    silver = write_datasets(tables.silver, new_scratch_path(spark, "silver"))
    trait_values = consolidation.collect_trait_values(
        silver, tables.raw("telecoms"), tables.raw("external_ids")
    )
    trait_values = materialize(trait_values, "values", dense=True)
    reviewed_pairs, (evidence, candidates) = run_concurrently(
        spark,
        lambda: matcher.train_and_evaluate_matcher(
            tables.raw("reviewed_pairs"), silver.patients, root, trait_values
        ),
        lambda: consolidation.build_candidate_features(
            silver, trait_values, max_variants
        ),
    )
    classified_pairs = consolidation.classify_pairs(
        matcher.score_pairs(candidates, f"{root}/model"), evidence, min_score
    )
    matches = write_parquet(classified_pairs, f"{root}/candidates").filter(
        "decision = 'merge'"
    )
    merged_persons = consolidation.cluster_matches(matches, evidence)
    proposals = write_parquet(
        consolidation.propose_crosswalk_rows(merged_persons, silver.crosswalk),
        f"{root}/proposed_crosswalk",
    )

    amended_silver = silver._replace(
        crosswalk=consolidation.amend_crosswalk(silver.crosswalk, proposals)
    )
    lines, _ = run_concurrently(
        spark,
        lambda: write_lines(
            build_patient_documents(consolidate(amended_silver)),
            f"{root}/patients_fhir",
            gzip=True,
        ),
        lambda: write_parquet(
            consolidation.evaluate_merges(reviewed_pairs, merged_persons, evidence),
            f"{root}/merge_quality",
        ),
    )
    return consolidation.with_absorbed_count(with_patient_id(lines), merged_persons)
