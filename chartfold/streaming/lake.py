"""Incremental updates to the whole data lake from incoming CSV files for all four sources."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartfold.fhir.resource import DEFAULT_STYLE, DocumentStyle
from chartfold.operators.cleaning import clean_datasets
from chartfold.operators.crosswalk import get_declared_merges, get_persons_for_numbers
from chartfold.operators.frames import union_all
from chartfold.operators.updates import (
    AffectedPersons,
    SilverLookup,
    open_document_store,
)
from chartfold.session import run_concurrently
from chartfold.sources.by_key import LookupKeys
from chartfold.sources.keyed_table import KeyedTable
from chartfold.sources.schemas import SOURCES, Datasets
from chartfold.sources.tables import create_empty_table, write_batch
from chartfold.streaming.landing import FileLanding


class LiveLake(FileLanding):
    """Appends each batch of files to Bronze and Silver, and rebuilds the affected documents.

    Every source can change, and late files are always accepted. Deduplicated Silver rows are also
    indexed by IPP under ``index``, so each batch reads only the rows for the persons it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        line_sep: str | None = None,
        style: DocumentStyle = DEFAULT_STYLE,
    ):
        super().__init__(spark, folder, line_sep)
        self.style = style
        self.documents = open_document_store(spark, f"{folder}/documents")
        empty_silver = clean_datasets(
            Datasets(*[create_empty_table(spark, source.name) for source in SOURCES])
        )
        self.index = SilverLookup.laid_out(empty_silver, self._set_of_rows)

    def _set_of_rows(self, df: DataFrame, name: str, key: str) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/index/{name}",
            df.schema,
            df.columns,
            found_by=key,
        )

    def _append_silver(self, batch_id: int) -> Datasets:
        cleaned = clean_datasets(
            Datasets(*[self.records(source, batch_id) for source in SOURCES])
        )
        paths = [f"{self.folder}/silver/{source.folder}" for source in SOURCES]
        return Datasets(
            *run_concurrently(
                self.spark,
                *[
                    partial(write_batch, *df_and_path, batch_id)
                    for df_and_path in zip(cleaned, paths)
                ],
            )
        )

    def _add_to_index(self, silver_batch: Datasets) -> None:
        def upsert_distinct(table: KeyedTable, df: DataFrame) -> None:
            if not df.isEmpty():
                table.upsert(df.select(*table.keys).distinct())

        updates = zip(
            self.index, [*silver_batch, get_declared_merges(silver_batch.crosswalk)]
        )
        run_concurrently(
            self.spark, *[partial(upsert_distinct, table, df) for table, df in updates]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        silver_batch = self._append_silver(batch_id)
        self._add_to_index(silver_batch)
        ipps = union_all([df.select("ipp") for df in silver_batch])
        linked_persons = get_persons_for_numbers(
            ipps, self.index.crosswalk.find(LookupKeys(ipps, "ipp"))
        )
        # An IPP is treated as a separate person until its first crosswalk row arrives, so refresh it too.
        affected_persons = linked_persons.union(
            silver_batch.crosswalk.select("ipp").dropna()
        ).distinct()
        AffectedPersons(affected_persons, self.index.merges).refresh(
            self.documents, self.index, self.style
        )

    def result(self) -> DataFrame:
        """Return the current documents."""
        return self.documents.read()
