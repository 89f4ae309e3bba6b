"""DataFrame helpers shared by the corpus operators.

Input columns are packed into a single ``row`` struct to avoid name collisions with an operator's internal columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and select it alongside the given expressions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_row(packed: DataFrame, /, *names: str, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``names`` and ``columns``, overwriting packed columns with the same name."""
    added_cols = {**{name: F.col(name) for name in names}, **columns}
    fields = {
        name: F.col("row").getField(name)
        for name in packed.schema["row"].dataType.names
    }
    retained_cols = {
        name: field
        for name, field in fields.items()
        if name in added_cols or name.lower() not in added_cols
    }
    return packed.select(
        *(
            column.alias(name)
            for name, column in {**retained_cols, **added_cols}.items()
        )
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that sorts by id (nulls first) and distinguishes texts that share an id."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )
