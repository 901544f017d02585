"""Train/test split shared by all models.

Folds depend only on the product id, so the split is deterministic and all reviews of a product are assigned to
the same fold.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

N_FOLDS = 5
TEST_FOLD = 0
VALIDATION_FOLD = 1


def fold_no() -> Column:
    return F.pmod("product_id", F.lit(N_FOLDS)).cast("int")


def is_test() -> Column:
    return fold_no() == TEST_FOLD
