"""Debug sink: print decoded topic records."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery


def printed(rows: DataFrame, write: Callable[[str], None] = print) -> DataFrame:
    """``rows``, each printed by the executor that returns it."""

    def echo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                write(str(row))
            yield batch

    return rows.mapInArrow(echo, rows.schema)


def echo_to_console(stream: DataFrame, checkpoint: str, write: Callable[[str], None] = print) -> StreamingQuery:
    """Print every row of a stream once, in append mode, on the executors."""

    def echo(row: Row) -> None:
        write(str(row.asDict()))

    return (
        stream.writeStream.foreach(echo)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
