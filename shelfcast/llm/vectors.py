"""Column expressions on embedding vectors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are finite. Never returns null."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < math.inf), lit(False)
    )
