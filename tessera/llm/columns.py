"""Adding columns computed from a text column, an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tessera.llm.wordhash import slices


def with_text_columns(
    rows: DataFrame,
    text: str,
    compute: Callable[[pa.Array], list],
    schema: str,
    keep: list[str] | None = None,
    slice_bytes: int = 4 << 20,
) -> DataFrame:
    """``rows`` with the columns of ``schema`` added, computed from the column ``text``.

    ``compute`` gets the texts of some rows as one Arrow array and returns one array or
    list per new column.  ``keep`` names the columns to carry along (all by default); a
    carried column with the name of a new one gives way to it.  No shuffle takes place.
    """
    keep = rows.columns if keep is None else keep
    new = _parse_datatype_string(schema)
    packed = rows.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("carried_row"), F.col(f"`{text}`").cast("string").alias("text"))
    inside = text in keep and dict(rows.dtypes)[text] == "string"
    if inside:  # the text travels once
        packed = packed.select("carried_row")
    at = keep.index(text) if inside else None

    def texts(batch: pa.RecordBatch) -> pa.Array:
        return batch.column(0).field(at) if inside else batch.column(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [f.type for f in to_arrow_schema(new)]
        named = (pa.RecordBatch.from_arrays([b.column(0), texts(b)], ["carried_row", "text"]) for b in batches)
        for batch in slices(named, "text", slice_bytes):
            found = compute(batch.column(1))
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(found, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["carried_row", *new.names])

    out = packed.mapInArrow(run, StructType([StructField("carried_row", packed.schema["carried_row"].dataType), *new.fields]))
    carried = [F.col(f"carried_row.`{c}`").alias(c) for c in keep if c not in new.names]
    return out.select(*carried, *new.names)
