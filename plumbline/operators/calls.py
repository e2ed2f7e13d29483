"""Call an external service once per row."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from plumbline.functions.sql import to_ddl
from plumbline.records import Schema


def call_for_each_row(
    df: DataFrame,
    columns: Sequence[str],
    func: Callable[[dict], dict],
    result_schema: Schema,
    num_threads: int = 1,
) -> DataFrame:
    """Apply ``func`` to each row's ``columns`` and add its output as ``result_schema`` columns.

    Each task makes up to ``num_threads`` concurrent calls. The calls are repeated every time the
    returned DataFrame is evaluated, so materialize it before reusing it.
    """
    result_type = StructType.fromDDL(to_ddl(result_schema))
    arrow_type = to_arrow_type(result_type)

    def process_chunk(requests: pa.Array) -> pa.Array:
        return pa.array([func(request.as_py()) for request in requests], arrow_type)

    @F.arrow_udf(result_type)
    def process_batch(requests: pa.Array) -> pa.Array:
        chunk_size = -(-len(requests) // num_threads)
        chunks = (
            requests[i * chunk_size : (i + 1) * chunk_size] for i in range(num_threads)
        )
        with ThreadPoolExecutor(num_threads) as pool:
            return pa.concat_arrays(list(pool.map(process_chunk, chunks)))

    result_df = df.withColumn(
        "_call", process_batch.asNondeterministic()(F.struct(*columns))
    )
    return result_df.selectExpr("*", "_call.*").drop("_call")
