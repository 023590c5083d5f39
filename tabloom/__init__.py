"""tabloom: prepare dirty tabular data and train decision-tree classifiers at
scale on Spark, and measure how training time grows with data size."""

from tabloom.spec import CONNECTIONS, VIEWING, FeatureSpec

__all__ = ["CONNECTIONS", "VIEWING", "FeatureSpec"]
