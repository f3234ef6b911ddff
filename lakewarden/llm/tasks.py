"""The ways in which operators hand rows to their tasks: text by text, or group by group."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.llm.arrays import to_string_array, batch_by_bytes, run_offsets

TEXT_BATCH_BYTES = 1 << 19


def quoted_col(name: str) -> Column:
    """The column of exactly this name, even if it holds dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """A name for a working column that no input has."""
    return f"_{uuid.uuid4().hex}"


def uniform(*values: Column | str) -> Column:
    """A number strictly between 0 and 1 that looks random but depends on ``values`` alone."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / 2.0**52


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Just ``id`` and ``text``, without the rows that lack an id. A null text becomes empty."""
    text = coalesce(quoted_col(text_col).cast("string"), lit(""))
    return docs.select(
        quoted_col(id_col).cast("long").alias("id"), text.alias("text")
    ).dropna()


def map_text_batches(
    docs: DataFrame,
    text_col: str,
    compute: Callable[[pa.LargeStringArray], Sequence],
    schema: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` gives for a batch of texts.

    Batches are balanced by bytes, and a null text reaches ``compute`` as the empty one. All rows
    and other columns stay, but an input column named like a result is replaced.
    """
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    @arrow_udf(struct)
    def text_results(texts: pa.Array) -> pa.Array:
        batches = batch_by_bytes(to_string_array(texts), batch_bytes)
        results = [
            _to_record_batch(compute(batch), fields).to_struct_array()
            for batch in batches
        ]
        return pa.chunked_array(results, pa.struct(fields)).combine_chunks()

    # Behind a generator the function runs once per row, however often its fields are used.
    result = temp_column_name()
    once = explode(array(text_results(quoted_col(text_col).cast("string"))))
    added = {name: col(result)[name] for name in struct.names}
    return docs.withColumn(result, once).withColumns(added).drop(result)


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns in the order of ``schema``."""
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)
    return rows.mapInArrow(
        lambda part: (_to_record_batch(c, fields) for c in compute(part)), struct
    )


def release_memory() -> None:
    """Hand back what Arrow and NumPy have freed. A worker outlives its task and would keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    compute: Callable[[pa.Table, np.ndarray], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``compute(table, offsets)`` on tables of whole groups, each group sorted by ``order``.

    Unlike ``applyInArrow`` this passes many small groups in one call. The keys are integers
    without nulls, and the caller has split its groups to a bounded size.
    """

    def each_table(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for table, offsets in _iter_complete_groups(batches, keys):
            yield from compute(table, offsets)

    grouped = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_batches(grouped, each_table, schema)


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*unfinished, batch])
        offsets = run_offsets(*(table[key].to_numpy() for key in keys))[:-1]
        if len(offsets) > 1:
            yield table[: offsets[-1]], offsets
        unfinished = table[offsets[-1] :].to_batches()
    if unfinished:
        table = pa.Table.from_batches(unfinished)
        yield table, np.array([0, len(table)])


def _to_record_batch(columns: Sequence, fields: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, fields, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)
