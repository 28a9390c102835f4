"""Map-side deduplication before a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, keeping at least one copy of every distinct row.

    Streaming ``dropDuplicates`` has no partial aggregation before its shuffle, so without this
    every copy of a heavily duplicated row would be sent to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
