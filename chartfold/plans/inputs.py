"""Input tables and output paths for the plans."""

import logging
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from chartfold.operators import cleaning
from chartfold.operators.crosswalk import build_person_links
from chartfold.operators.survivorship import select_master_records
from chartfold.session import map_concurrently
from chartfold.sources import layers
from chartfold.sources.line_archive import split_archive_into_blocks
from chartfold.sources.schemas import (
    ADDRESSES,
    OPPOSITION_ANSWERS,
    CROSSWALK,
    PATIENTS,
    SOURCES,
    Datasets,
    Source,
)
from chartfold.sources.scratch import new_scratch_path
from chartfold.sources.tables import read_table

log = logging.getLogger(__name__)


class SourceTables:
    """Lazy access to a folder of source tables and the derived DataFrames shared by the plans.

    The folder contains one ``<name>.parquet`` per table, or is the Bronze layer of a data lake. Tables
    are opened only when accessed, and no transformations are executed here.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        matching_source = next(
            (source for source in SOURCES if source.name == name), None
        )
        if matching_source and layers.read_layer_state(self.spark, self.folder):
            layers.require_finished(self.spark, self.folder)
            return f"{self.folder}/{matching_source.folder}"
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table without cleaning it."""
        return read_table(self.spark, self.path(name), name, spread)

    def _extract(self, source: Source) -> DataFrame:
        # Spread these tables across partitions because names and street lines are expensive to clean.
        return self.raw(source.name, spread=source in (PATIENTS, ADDRESSES))

    @cached_property
    def bronze(self) -> Datasets:
        return Datasets(*map_concurrently(self.spark, self._extract, SOURCES))

    @cached_property
    def silver(self) -> Datasets:
        return cleaning.clean_datasets(self.bronze)

    @cached_property
    def patients(self) -> DataFrame:
        return cleaning.clean_patients(self._extract(PATIENTS))

    @cached_property
    def addresses(self) -> DataFrame:
        return cleaning.clean_addresses(self._extract(ADDRESSES))

    @cached_property
    def crosswalk(self) -> DataFrame:
        return cleaning.clean_crosswalk(self._extract(CROSSWALK))

    @cached_property
    def answers(self) -> DataFrame:
        return cleaning.clean_answers(self._extract(OPPOSITION_ANSWERS))

    @cached_property
    def links(self) -> DataFrame:
        return build_person_links(self.crosswalk)

    @cached_property
    def masters(self) -> DataFrame:
        return select_master_records(self.patients, self.links)

    @cached_property
    def csv_lines(self) -> DataFrame:
        return split_archive_into_blocks(self.raw("csv_lines"))


@cache
def _warn_of_scratch_output() -> None:
    log.warning(
        "without an output folder, what a job writes ends with the application and cannot be resumed"
    )


def output_path(spark: SparkSession, output: str | None, name: str = "") -> str:
    """Return the path to ``name`` under ``output``, or under a new scratch folder if none is given."""
    if not output:
        _warn_of_scratch_output()
    return f"{output or new_scratch_path(spark, 'output')}/{name}".rstrip("/")
