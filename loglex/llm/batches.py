"""Adding Python-computed columns to a DataFrame batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def with_computed(
    df: DataFrame,
    text: str,
    schema: str,
    make: Callable[[], Callable[[pa.StringArray], Sequence]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Run a function over the column ``text`` and return ``keep`` plus its results.

    ``make`` is called once per task and gives a function from the texts of
    one Arrow batch to one list or Arrow array per field of ``schema``. ``keep`` names
    the columns to carry along (all by default), untouched by Python;
    columns that share a name with a result are replaced.
    """
    added = StructType.fromDDL(schema)
    names = [f.name for f in added]
    taken = {n.lower() for n in names}
    carried = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    out = StructType([df.schema[c] for c in carried] + list(added))
    # a text that is carried along goes to Python once
    at = carried.index(text) if text in carried else len(carried)
    source = df.select(*[df[c] for c in carried], *([df[text].alias("_computed_from")] if at == len(carried) else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = make()
        types = [to_arrow_type(f.dataType) for f in added]
        for batch in batches:
            values = compute(batch.column(at))
            new = [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(carried))] + new, carried + names)

    return source.mapInArrow(run, out)
