"""As-of join that matches each row to the latest observation on or before its date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.salting import SALT_COLUMN, salt_hot_keys


def asof_join(
    df: DataFrame,
    observations: DataFrame,
    key: str,
    date_col: str,
    observed_on_col: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Add the columns of the key's latest observation on or before ``date_col``, or nulls if there is none.

    ``observations`` must have one row per key and date. Both sides are unioned, sorted by date within
    each key and forward-filled, so there is one shuffle and no join fan-out. Hot keys are salted
    across several window partitions; see ``salt_hot_keys`` for ``spread_by``.
    """
    observation_cols = [name for name in observations.columns if name != key]
    right_df = observations.dropna(subset=[key, observed_on_col]).select(
        key,
        F.col(observed_on_col).alias(date_col),
        F.struct(*observation_cols).alias("_observation"),
    )
    left_df, right_df = salt_hot_keys(df, right_df, [key], spread_by=spread_by)
    is_left_row = F.isnull("_observation")
    window = (
        Window.partitionBy(key, SALT_COLUMN)
        .orderBy(date_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        left_df.unionByName(right_df, allowMissingColumns=True)
        .withColumn("_latest", F.last("_observation", ignorenulls=True).over(window))
        .filter(is_left_row)
        .select(*df.columns, "_latest.*")
    )
