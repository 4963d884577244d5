"""txrisk: customer credit-risk analytics on Spark.

Cleans a transaction export, builds per-customer behaviour features, derives a
proxy risk label by clustering recency, frequency and monetary value, encodes
features as Weight of Evidence, trains and compares classifiers with MLlib, and
scores tables or streams from a registered model.
"""

__version__ = "0.1.0"
