"""Customer segmentation, repurchase modelling and cohort value curves on Apache Spark."""

__version__ = "0.1.0"
