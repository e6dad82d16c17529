"""Helpers for running vectorised code on a text column inside Spark tasks, a few megabytes at a time."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tracetide.llm.arrays import split_by_budget, find_run_offsets

_SLICE_BYTES = 2 << 20

Model = TypeVar("Model")


def sanitized_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8, the form that every operator reads."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def apply_text_udf(
    func: Callable[..., Sequence], schema: str, *columns: Column
) -> Column:
    """Apply ``func`` to slices of the text and ``columns`` as an Arrow UDF, returning a struct of the DDL ``schema``.

    ``func`` returns one array per field. Only these columns are sent to Python; the rest of the row stays in the JVM.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in iter_text_slices(
            [pa.record_batch(list(arrays), ["text", *map(str, range(1, len(arrays)))])]
        ):
            outputs_with_fields = zip(func(*chunk.columns), arrow_type, strict=True)
            field_arrays = [
                pa.array(output, field.type) for output, field in outputs_with_fields
            ]
            results.append(
                pa.StructArray.from_arrays(field_arrays, fields=list(arrow_type))
            )
        return pa.concat_arrays(results)

    # The UDF is deterministic, but marking it nondeterministic stops Spark re-evaluating it for every filter on it.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(
        sanitized_text(), *columns
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], n_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``n_bytes`` of text to keep intermediate arrays small. A text is never split."""
    for batch in batches:
        batch = batch.set_column(
            batch.schema.get_field_index("text"),
            "text",
            batch["text"].cast(pa.string()),
        )
        for start, stop in split_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), n_bytes
        ):
            yield batch.slice(start, stop - start)
        # Python workers are reused across tasks, so each memory pool would otherwise retain its peak allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches so that no group spans two of them. The input must be sorted by the numeric ``keys``."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch])
            last_group_start = find_run_offsets(
                *[combined[key].to_numpy() for key in keys]
            )[-2]
            pending = [combined.slice(last_group_start)]
            if last_group_start:
                yield combined.slice(0, last_group_start)
    yield from pending


def shared(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast an object of bounded size and return a getter for use in tasks.

    Each Python worker deserialises the object once for all its tasks, and does not need this package installed.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    def get_model() -> Model:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache.pop("packed"))
        return cache["model"]

    return get_model


def temp_column_name() -> str:
    """Generate a unique temporary column name that does not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add the given struct fields (all by default) as top-level columns, overwriting any with the same names."""
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, struct)
    fields = fields or struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)
