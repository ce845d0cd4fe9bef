"""Adding a result computed in Arrow batches to every row of a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from playmart.llm.worker_memory import bound_batches, give_back_memory


def quoted(name: str) -> str:
    """A column name for ``F.col``, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def annotate(
    table: DataFrame,
    text: str,
    keep: Sequence[str],
    result: str,
    function: Callable[[pa.Array], list | pa.Array],
) -> DataFrame:
    """One row ``(row, found)`` for each row of ``table``.

    ``row`` is a struct of the columns in ``keep``, so no column of the
    table can clash with the result; ``found`` is what ``function`` gives
    for the text.  ``function`` gets the text column of a batch and
    returns as many values of the DDL type ``result``.  Nothing is shuffled.
    """
    bound_batches(table.sparkSession)
    names = list(keep)
    inside = names.index(text) if text in names else None
    columns = [F.struct(*[F.col(quoted(c)) for c in names]).alias("row")]
    if inside is None:
        columns.append(F.col(quoted(text)).cast("string").alias("text"))
    slim = table.select(*columns)
    schema = StructType([slim.schema["row"], StructField("found", DataType.fromDDL(result))])
    found_type = to_arrow_type(schema["found"].dataType)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                row = batch.column(0)
                texts = batch.column(1) if inside is None else row.field(inside)
                found = function(texts)
                if not isinstance(found, pa.Array):
                    found = pa.array(found, found_type)
                rows = pa.RecordBatch.from_arrays([row, found.cast(found_type)], names=["row", "found"])
                del batch, row, texts, found
                give_back_memory()
                yield rows
                del rows
        give_back_memory()

    return slim.mapInArrow(run, schema)
