"""Hold out the last year of sales for out-of-sample model evaluation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, date_key_to_date

HOLDOUT_PERIOD = timedelta(days=365)


def holdout_cutoff(sales: DataFrame) -> date:
    """Return the last date of the training period, or today as an arbitrary default if there are no sales."""
    last_sale_date = sales.select(date_key_to_date(F.max("date_key"))).first()[0]
    return last_sale_date - HOLDOUT_PERIOD if last_sale_date else date.today()


def filter_sales_up_to(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return the sales lines dated on or before ``cutoff``."""
    return sales.filter(F.col("date_key") <= date_key(F.lit(cutoff)))
