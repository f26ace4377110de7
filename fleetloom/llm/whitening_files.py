"""Save and load whitening models so that later vectors and queries use the same transform."""

import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from fleetloom.llm.whitening import CenteringStats, WhiteningModel
from fleetloom.location import Location

_ARRAY_FIELDS = ("covariance", "axes", "variances")


def save_whitening(
    spark: SparkSession, models: Mapping[int, WhiteningModel], path: str
) -> None:
    """Write the models from ``fit_whitening`` to a new JSON file without loss of precision."""
    records = [
        {"count": model.centre.count, "sums": model.centre.sums.tolist()}
        | {name: getattr(model, name).tolist() for name in _ARRAY_FIELDS}
        for model in models.values()
    ]
    Location(spark, path).create_text(json.dumps(records))


def load_whitening(spark: SparkSession, path: str) -> dict[int, WhiteningModel]:
    """Load the models written by ``save_whitening``, keyed by vector length."""
    return {
        len(record["sums"]): WhiteningModel(
            CenteringStats(record["count"], np.array(record["sums"], object)),
            *[np.array(record[name], float) for name in _ARRAY_FIELDS],
        )
        for record in json.loads(Location(spark, path).read_text())
    }
