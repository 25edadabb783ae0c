"""Models of players, users and markets.

To find a model's parameters, PySpark reads all of its attributes but plain properties. ``trees`` is a cached one, so fitting or
loading an ensemble would wrap each of its trees, which takes seconds for hundreds of them. As a plain property it is only
read when asked for.
"""

from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.ml.regression import GBTRegressionModel

for _kind in (GBTClassificationModel, GBTRegressionModel, RandomForestClassificationModel):
    if isinstance(_kind.trees, cached_property):
        _kind.trees = property(_kind.trees.func)
