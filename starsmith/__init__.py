"""starsmith: star ratings for football players, computed with Spark.

The library merges football, medical and social records by player, validates the
client messages built from them, derives three rounded features, checks class
balance and feature coverage, cuts ordered learning sets, trains and selects
MLlib classifiers, scores every player from one to five stars and judges the
predictions against expert labels.  Every step is a ``DataFrame -> DataFrame``
function over whole tables; the streaming module runs the same steps over
arriving records.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
