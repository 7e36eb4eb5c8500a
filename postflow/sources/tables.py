"""Tables stored as Parquet under a folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a table; known tables are read with their explicit schema."""
    reader = spark.read
    if name in schemas.TABLES:
        reader = reader.schema(schemas.TABLES[name])
    return reader.parquet(table_path(folder, name))


def _as_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source treats a plain path as the partition base folder,
    which fails when a table is a single file; a glob that matches only the
    path itself (its last character as a one-letter class) works for a file
    and for a folder that files keep landing in.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


# Files per micro-batch when a stream starts on a backlog, so the first batch
# of a large landing folder is cut into bounded batches (available-now
# triggers honour the limit too).
FILES_PER_BATCH = 1000


def stream_table(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream new Parquet files of a table as they land under ``path``."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))
