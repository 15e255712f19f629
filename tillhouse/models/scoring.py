"""Apply fitted linear models as column expressions.

A model's ``transform`` calls a UDF on each row's feature vector, and in Spark 4.1 it cannot be serialized
to executors once the session has used an ``Observation``. Native column arithmetic avoids both problems.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

LinearModel = LogisticRegressionModel | LinearRegressionModel


def one_hot_score(model: LinearModel, cardinalities: Mapping[str, int]) -> Column:
    """Compute the linear score from category index columns, given their ``cardinalities`` in feature order."""
    weights = F.lit(model.coefficients.toArray())
    score = F.lit(model.intercept)
    offset = 0
    for index_col, cardinality in cardinalities.items():
        score += weights[F.col(index_col).cast("int") + offset]
        offset += cardinality
    return score
