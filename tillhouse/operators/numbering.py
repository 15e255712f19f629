"""Gap-free surrogate ids without a global sort."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime import materialize, create_small_df


def assign_ids(df: DataFrame, id_col: str, start: int = 1) -> tuple[DataFrame, range]:
    """Prepend ``id_col`` with unique, consecutive ids from ``start``; return the DataFrame and the id range.

    The rows are written to shared storage, and each id is the row's index in its file, offset by the
    row count of all earlier files. This avoids shuffling the rows, gives duplicates distinct ids and
    is deterministic across task retries. Only one count per file is collected to the driver.
    """
    materialized_df = materialize(df, "unnumbered").selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    row_counts = dict(sorted(materialized_df.groupBy("_file").count().collect()))
    file_offsets = zip(
        row_counts, accumulate(row_counts.values(), initial=start), strict=False
    )
    with_offsets_df = lookup_join(
        materialized_df,
        create_small_df(df.sparkSession, file_offsets, "_file string, _first bigint"),
        "_file",
    )
    id_range = range(start, start + sum(row_counts.values()))
    return (
        with_offsets_df.select(F.expr("_first + _place").alias(id_col), *df.columns),
        id_range,
    )
