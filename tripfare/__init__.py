"""Trip and fare analytics on Spark.

Read raw taxi trip records, clean them, report demand and fare statistics,
and train and evaluate an elastic-net fare model, all as Spark jobs.

The most used entry points are re-exported here; everything else lives in
``tripfare.operators``, ``tripfare.plans`` and ``tripfare.streaming``.
"""

from tripfare.operators.cleaning import clean_trips, compute_fill_values
from tripfare.plans.fare_model import FareModel, train_fare_model
from tripfare.sources.trips import read_trips

__version__ = "0.1.0"

__all__ = ["FareModel", "clean_trips", "compute_fill_values", "read_trips", "train_fare_model"]
