"""Read and write layers, each made up of four Parquet datasets and a state file.

Spark's ``_SUCCESS`` marker covers only one dataset. An interrupted rerun leaves four folders
that each look complete but come from different runs, so a layer also has a state file, which marks
it unfinished from before its first dataset is modified until after its last is written.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from chartfold.session import map_concurrently
from chartfold.sources import files
from chartfold.sources.schemas import SOURCES, Datasets, Source, check_columns
from chartfold.sources.tables import write_parquet

_STATE_FILE = "_layer.json"


class UnfinishedLayerError(RuntimeError):
    """Raised when a layer is read before the job that writes it has finished."""


@dataclass(frozen=True)
class LayerState:
    """Which run wrote a layer, from which input, and whether it finished."""

    run_id: str | None
    built_from: str | None
    finished: bool


def read_layer_state(spark: SparkSession, folder: str) -> LayerState | None:
    """Return a layer's state, or None if it has no state file (for example, when another tool wrote it)."""
    state_json = files.read_text_file(spark, f"{folder}/{_STATE_FILE}")
    if state_json is None:
        return None
    try:
        return LayerState(**json.loads(state_json))
    except json.JSONDecodeError:
        return LayerState(None, None, finished=False)


def get_last_run_id(spark: SparkSession, folder: str) -> str | None:
    """Return the ID of the run that last wrote to a layer, or None if unknown."""
    state = read_layer_state(spark, folder)
    return state.run_id if state else None


def is_up_to_date(spark: SparkSession, folder: str, input_id: str | None) -> bool:
    """Return whether the layer is finished and was built from exactly this input."""
    state = read_layer_state(spark, folder)
    return bool(state and state.finished and input_id and state.built_from == input_id)


@contextmanager
def writing_layer(
    spark: SparkSession, folder: str, built_from: str | None = None
) -> Iterator[None]:
    """Mark the layer unfinished on entry, and finished only if the block exits without an error."""
    run_id = uuid.uuid4().hex

    def write_state(finished: bool) -> None:
        files.write_text_file(
            spark,
            f"{folder}/{_STATE_FILE}",
            json.dumps(asdict(LayerState(run_id, built_from, finished))),
        )

    write_state(finished=False)
    yield
    write_state(finished=True)


def write_datasets(datasets: Datasets, folder: str) -> Datasets:
    """Overwrite the four datasets of a layer and return them as stored."""
    dfs_by_name = datasets.by_name()

    def write_source(source: Source) -> DataFrame:
        return write_parquet(dfs_by_name[source.name], f"{folder}/{source.folder}")

    return Datasets(
        *map_concurrently(datasets.patients.sparkSession, write_source, SOURCES)
    )


def write_layer(
    datasets: Datasets, folder: str, built_from: str | None = None
) -> Datasets:
    """Run ``write_datasets`` and mark the layer finished on success."""
    with writing_layer(datasets.patients.sparkSession, folder, built_from):
        return write_datasets(datasets, folder)


def require_finished(spark: SparkSession, folder: str) -> None:
    """Raise unless the layer is finished. Without a state file, fall back to each dataset's ``_SUCCESS`` marker."""
    state = read_layer_state(spark, folder)
    if state is None:
        finished = all(
            files.exists(spark, f"{folder}/{source.folder}/_SUCCESS")
            for source in SOURCES
        )
    else:
        finished = state.finished
    if not finished:
        raise UnfinishedLayerError(
            f"{folder} is missing or unfinished; run the job that writes it"
        )


def read_layer(spark: SparkSession, folder: str) -> Datasets:
    """Read the four datasets of a layer, raising if it is partially written or missing columns."""
    require_finished(spark, folder)

    def read_source(source: Source) -> DataFrame:
        return check_columns(
            spark.read.parquet(f"{folder}/{source.folder}"), source.name
        )

    return Datasets(*map_concurrently(spark, read_source, SOURCES))
