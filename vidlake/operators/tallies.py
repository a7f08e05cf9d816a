"""Per-key item counts, stored as parallel ``items`` and ``occurrences`` arrays in a single row.

This layout shuffles and stores each key once instead of once per item.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vidlake.shipping import ship_package


def merge_counts_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Sum item counts within each partition into one row of distinct items per key, sorted by key.

    A task holds only one batch and one key's distinct items in memory, however many rows a key has.
    """
    ship_package(df.sparkSession)
    sorted_df = df.select(*key_cols, "items", "occurrences").sortWithinPartitions(
        *key_cols
    )
    return sorted_df.mapInArrow(_merge_sorted_batches, sorted_df.schema)


def _merge_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        merged = _merge_batch(pa.concat_batches([*pending, batch]))
        if len(merged) > 1:
            yield merged[:-1]
        pending = [merged[-1:]]
    yield from pending


def _merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    items = batch["items"]
    occurrences = batch["occurrences"]
    keys = batch.drop_columns(["items", "occurrences"])
    is_group_start = ~keys.to_pandas(integer_object_nulls=True).duplicated().to_numpy()
    encoded = items.flatten().dictionary_encode()
    cardinality = max(len(encoded.dictionary), 1)
    group_ids = np.repeat(is_group_start.cumsum() - 1, items.value_lengths().to_numpy())
    pair_ids, inverse_indices = np.unique(
        group_ids * cardinality + encoded.indices.to_numpy(), return_inverse=True
    )
    sums = np.bincount(inverse_indices, occurrences.flatten().to_numpy()).astype(
        np.int64
    )
    offsets = pa.array(
        np.searchsorted(pair_ids, np.arange(is_group_start.sum() + 1) * cardinality),
        pa.int32(),
    )
    items = pa.ListArray.from_arrays(
        offsets, encoded.dictionary.take(pair_ids % cardinality), items.type
    )
    occurrences = pa.ListArray.from_arrays(offsets, pa.array(sums), occurrences.type)
    return pa.record_batch(
        [*keys.filter(is_group_start).columns, items, occurrences], schema=batch.schema
    )
