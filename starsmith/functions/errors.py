"""Error flag of a label pair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_error(expert: Column | str = "expert_label", classifier: Column | str = "classifier_label") -> Column:
    """True when the two labels differ; a null on one side is an error, two nulls match."""
    e = F.col(expert) if isinstance(expert, str) else expert
    c = F.col(classifier) if isinstance(classifier, str) else classifier
    return ~e.eqNullSafe(c)
