"""Adding columns computed by a function over Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def named(column: str):
    """The column called exactly ``column``, whatever characters its name has."""
    return F.col("`" + column.replace("`", "``") + "`")


def add_columns(df: DataFrame, inputs: list[str], compute: Callable[..., list[pa.Array]],
                fields: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns of ``fields`` (DDL) that ``compute`` makes of the ``inputs``.

    The other columns pass through; one that has a new column's name is
    replaced.  ``compute`` sees one Arrow batch at a time, so no task holds more.
    """
    new = T.StructType.fromDDL(fields)
    rest = [c for c in df.columns if c not in drop and c not in new.names]
    packed = df.select(F.struct(F.lit(0).alias("_"), *map(named, rest)).alias("row"),
                       *[named(c).alias(f"in{k}") for k, c in enumerate(inputs)])
    names = ["row", *(f"out{k}" for k in range(len(new)))]
    types = [packed.schema["row"].dataType, *(f.dataType for f in new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *compute(*batch.columns[1:])], names)

    out = packed.mapInArrow(run, T.StructType(list(map(T.StructField, names, types))))
    return out.select(*[F.col("row").getField(c).alias(c) for c in rest],
                      *[F.col(f"out{k}").alias(f.name) for k, f in enumerate(new)])
