"""Broadcast a model or tokenizer to the executors."""

import pickle
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size value with its functions and classes, so executors don't need the package installed."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


@dataclass(frozen=True)
class _PickledPayload:
    packed: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.packed,)
