"""Helpers for running this package's Arrow functions in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vidlake.llm.words import chunk_by_size, encode_utf8
from vidlake.shipping import ship_package

Batches = Iterator[pa.RecordBatch]


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF that receives one array per input column."""
    ship_package(SparkSession.active())
    return arrow_udf(lambda *values: func(*values), return_type)(*cols)


def apply_text_udf(
    func: Callable[[list[bytes]], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to chunks of UTF-8 encoded texts. It must return one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in chunk_by_size(encode_utf8(texts))]
        )

    return apply_arrow_udf(process_batch, return_type, text.cast("string"))
