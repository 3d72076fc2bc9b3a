"""Train/holdout split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_holdout() -> Column:
    """Return true for every fifth customer, whose rows are excluded from training.

    Holdout rows are scored like all others and used for evaluation. Splitting by customer avoids
    leakage: a customer's rows are correlated and would otherwise inflate the metrics.
    """
    return F.col("customer_id") % 5 == 0
