"""Medallion pipeline from source CSV files to one FHIR Patient JSON line per person.

::

    drops --> bronze/  raw text                 patients, adresses, ipp, opposition
          --> silver/  typed and normalized     patients, adresses, ipp, opposition
          --> gold/    one document per person  patients_fhir

Each layer reads the previous layer from storage, so layers can be built independently and in separate applications.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from chartfold.fhir.bundles import build_collection_bundles
from chartfold.fhir.resource import (
    DEFAULT_STYLE,
    DocumentStyle,
    build_patient_documents,
    build_patient_resources,
    with_patient_id,
)
from chartfold.operators.cleaning import clean_datasets
from chartfold.operators.mappings import MappingTable
from chartfold.operators.persons import consolidate, build_flat_persons
from chartfold.session import run_concurrently
from chartfold.sources import layers
from chartfold.sources.csv_drops import (
    SOURCE_FILE,
    Drops,
    compute_drop_fingerprint,
    land,
)
from chartfold.sources.schemas import Datasets
from chartfold.sources.tables import write_csv, write_json, write_lines, write_parquet

EXPORT_FORMATS = ("json", "csv", "bundles")

log = logging.getLogger(__name__)


class Lake:
    """Bronze, Silver and Gold layers under one root folder. Silver uses the codes in ``mappings`` if provided."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        style: DocumentStyle = DEFAULT_STYLE,
        mappings: MappingTable | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.style = style
        self.mappings = mappings
        self.bronze_folder = f"{folder}/bronze"
        self.silver_folder = f"{folder}/silver"
        self.gold_folder = f"{folder}/gold"

    def bronze(self) -> Datasets:
        """Read the completed Bronze layer."""
        return layers.read_layer(self.spark, self.bronze_folder)

    def silver(self) -> Datasets:
        """Read the completed Silver layer."""
        return layers.read_layer(self.spark, self.silver_folder)

    def documents(self) -> DataFrame:
        """Read the completed Gold layer as ``patient_id`` and ``json`` columns."""
        layers.require_finished(self.spark, self.gold_folder)
        return with_patient_id(
            self.spark.read.text(f"{self.gold_folder}/patients_fhir").toDF("json")
        )

    def refused_files(self) -> DataFrame:
        """Return the files rejected by the last ingestion, with their headers."""
        return self.spark.read.parquet(f"{self.bronze_folder}/refused_files")

    def build_bronze(self, drops: Drops) -> Datasets:
        """Ingest source files with valid headers and report the rejected ones."""
        return self._land(drops, compute_drop_fingerprint(self.spark, drops))

    def _land(self, drops: Drops, fingerprint: str) -> Datasets:
        with layers.writing_layer(self.spark, self.bronze_folder, fingerprint):
            landing = land(self.spark, drops)
            datasets = Datasets(*[df.drop(SOURCE_FILE) for df in landing.datasets])
            bronze, _ = run_concurrently(
                self.spark,
                lambda: layers.write_datasets(datasets, self.bronze_folder),
                lambda: self._report_refused(landing.refused),
            )
            return bronze

    def build_silver(self, bronze: Datasets | None = None) -> Datasets:
        """Build the Silver layer by cleaning ``bronze``, which defaults to this lake's Bronze layer."""
        input_version = self._silver_input() if bronze is None else None
        clean = self.mappings.clean if self.mappings else clean_datasets
        return layers.write_layer(
            clean(bronze or self.bronze()), self.silver_folder, input_version
        )

    def build_gold(
        self, documents: DataFrame | None = None, gzip: bool = False
    ) -> DataFrame:
        """Consolidate the Silver layer into one document per person, or write precomputed ``documents`` if provided."""
        if documents is None:
            documents = build_patient_documents(consolidate(self.silver()), self.style)
        with layers.writing_layer(self.spark, self.gold_folder, self._gold_input()):
            write_lines(documents, f"{self.gold_folder}/patients_fhir", gzip=gzip)
        return self.documents()

    def build(self, drops: Drops) -> list[str]:
        """Build any missing, incomplete or stale layers and return their names.

        An interrupted run resumes after the last completed layer.
        """
        fingerprint = compute_drop_fingerprint(self.spark, drops)
        if layers.is_up_to_date(self.spark, self.bronze_folder, fingerprint):
            return self.refine()
        self._land(drops, fingerprint)
        return ["bronze", *self.refine()]

    def refine(
        self, documents: DataFrame | None = None, gzip: bool = False
    ) -> list[str]:
        """Like ``build``, but start from the stored Bronze layer. Arguments are passed to ``build_gold``."""
        built_layers = []
        if not layers.is_up_to_date(
            self.spark, self.silver_folder, self._silver_input()
        ):
            self.build_silver()
            built_layers.append("silver")
        if not layers.is_up_to_date(self.spark, self.gold_folder, self._gold_input()):
            self.build_gold(documents, gzip)
            built_layers.append("gold")
        return built_layers

    def export(self, output_format: str, folder: str) -> None:
        """Export Silver persons to ``<folder>/<output_format>`` as nested JSON, flat CSV or one FHIR Bundle per line."""
        silver = self.silver()
        path = f"{folder}/{output_format}"
        if output_format == "json":
            write_json(
                build_patient_resources(consolidate(silver), self.style).select(
                    "resource.*"
                ),
                path,
            )
        elif output_format == "csv":
            write_csv(build_flat_persons(silver), path)
        elif output_format == "bundles":
            write_lines(
                build_collection_bundles(
                    build_patient_documents(consolidate(silver), self.style)
                ),
                path,
            )
        else:
            raise ValueError(f"the format must be one of {', '.join(EXPORT_FORMATS)}")

    def _report_refused(self, rejected_files: DataFrame) -> None:
        count = write_parquet(
            rejected_files, f"{self.bronze_folder}/refused_files"
        ).count()
        if count:
            log.warning(
                "refused %d files; see %s/refused_files", count, self.bronze_folder
            )

    def _silver_input(self) -> str | None:
        run_id = layers.get_last_run_id(self.spark, self.bronze_folder)
        return (
            f"{run_id} with mappings {self.mappings.digest()}"
            if run_id and self.mappings
            else run_id
        )

    def _gold_input(self) -> str | None:
        run_id = layers.get_last_run_id(self.spark, self.silver_folder)
        return run_id and f"{run_id} as {self.style}"
