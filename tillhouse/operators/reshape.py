"""Union and unpivot helpers that let multiple checks share one scan and one shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``key_column``, ``key_value`` rows, casting the values to strings."""
    strings_df = df.select(*(F.col(name).cast("string") for name in columns))
    return strings_df.unpivot([], list(columns), "key_column", "key_value")
