"""Model broadcasting that does not require this package to be installed on executors."""

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")


class _PickleByValue:
    """Wrapper that serializes a value and the classes it needs with cloudpickle, and unpickles as that value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast an object of bounded size. Each worker process unpickles it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
