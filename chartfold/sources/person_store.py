"""Silver patient records, addresses and answers, co-partitioned by person.

All rows for a person share the same ``partition_no`` across the three datasets. This lets
``consolidate_attached`` process the store a few partitions at a time without the crosswalk,
and a single-person lookup reads only one partition directory.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartfold.operators.crosswalk import attach_person_to_rows, build_person_links
from chartfold.operators.frames import union_all
from chartfold.session import map_concurrently
from chartfold.sources import files
from chartfold.sources.layers import require_finished, writing_layer
from chartfold.sources.schemas import Datasets
from chartfold.sources.scratch import materialize

MIN_PARTITIONS = 8
PATIENT_IDS_PER_PARTITION = 5_000_000

_LAYOUT_FILE = "_layout.json"
_ROW_COUNT_COLUMNS = {
    "records": "record_rows",
    "addresses": "address_rows",
    "answers": "answer_rows",
}


def _compute_partition_id(patient_id: Column, partitions: int) -> Column:
    return F.pmod(F.xxhash64(patient_id.cast("bigint")), F.lit(partitions)).cast("int")


class PersonStore:
    """A fully written store at ``path``, with the datasets ``records``, ``addresses`` and ``answers``."""

    def __init__(self, spark: SparkSession, path: str):
        require_finished(spark, path)
        layout = json.loads(files.read_text_file(spark, f"{path}/{_LAYOUT_FILE}"))
        self.partitions = layout["partitions"]
        self.datasets = {
            name: spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{name}"
            )
            for name, schema in layout["schemas"].items()
        }

    @classmethod
    def write(cls, silver: Datasets, path: str, partitions: int = 0) -> "PersonStore":
        """Overwrite the store. By default, the partition count is derived from the crosswalk size."""
        spark = silver.patients.sparkSession
        links = materialize(build_person_links(silver.crosswalk), "links")
        partitions = partitions or max(
            MIN_PARTITIONS, links.count() // PATIENT_IDS_PER_PARTITION
        )
        datasets = dict(
            zip(_ROW_COUNT_COLUMNS, (silver.patients, silver.addresses, silver.answers))
        )

        def write_dataset(name: str) -> dict:
            df = attach_person_to_rows(datasets[name], links)
            df = df.withColumn(
                "partition_no", _compute_partition_id(F.col("patient_id"), partitions)
            )
            # Rebalancing splits a partition skewed by a catch-all person across several writers, and
            # sorting lets single-person lookups skip data within a file using Parquet statistics.
            sorted_df = df.hint("rebalance", "partition_no").sortWithinPartitions(
                "partition_no", "patient_id"
            )
            writer = sorted_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("partition_no").parquet(f"{path}/{name}")
            return df.schema.jsonValue()

        with writing_layer(spark, path):
            schemas = dict(
                zip(datasets, map_concurrently(spark, write_dataset, datasets))
            )
            files.write_text_file(
                spark,
                f"{path}/{_LAYOUT_FILE}",
                json.dumps({"partitions": partitions, "schemas": schemas}),
            )
        return cls(spark, path)

    def person(self, patient_id: int) -> dict[str, DataFrame]:
        """Return one person's rows from each dataset, scanning only that person's partition."""
        partition_filter = F.col("partition_no") == _compute_partition_id(
            F.lit(patient_id), self.partitions
        )
        person_filter = partition_filter & (F.col("patient_id") == patient_id)
        return {name: df.filter(person_filter) for name, df in self.datasets.items()}

    def in_partitions(self, *partition_ids: int) -> dict[str, DataFrame]:
        """Return each dataset filtered to the given partitions."""
        return {
            name: df.filter(F.col("partition_no").isin(*partition_ids))
            for name, df in self.datasets.items()
        }

    def census(self) -> DataFrame:
        """Return each stored person's row count per dataset and partition number."""
        tagged_dfs = [
            df.withColumn("dataset", F.lit(name)) for name, df in self.datasets.items()
        ]
        count_exprs = [
            F.count_if(F.col("dataset") == name).alias(column)
            for name, column in _ROW_COUNT_COLUMNS.items()
        ]
        counts_df = (
            union_all(tagged_dfs, fill=True)
            .groupBy("patient_id", "partition_no")
            .agg(*count_exprs)
        )
        return counts_df.select(
            "patient_id", *_ROW_COUNT_COLUMNS.values(), "partition_no"
        )
