"""Cluster packaged food products by their nutrient values, on Spark.

The package turns nested product records into a keyed wide feature table,
cleans and samples it reproducibly, standardizes the features, fits k-means
over a range of cluster counts, picks the best by silhouette and publishes
each product's cluster. Every step is a plain function over DataFrames.
"""

from clustermart.spec import FEATURES, FEATURE_COLUMNS, WANTED_NAMES, FeatureSpec, PipelineConfig

__all__ = ["FEATURES", "FEATURE_COLUMNS", "WANTED_NAMES", "FeatureSpec", "PipelineConfig"]
