"""Tests that Python workers receive rows in size-limited batches."""

import pyarrow as pa

from shelflake.llm.workers import map_batches
from tests.support import collect_sorted_rows


def test_map_batches_limits_batch_bytes_and_preserves_row_count(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    n_rows, n_bytes = zip(
        *collect_sorted_rows(
            map_batches(texts_df, measure_batches, "n_rows long, n_bytes long")
        )
    )
    assert sum(n_rows) == 200 and max(n_bytes) < 3_000_000
