"""Build bars, serving tables and analytics from market quotes on Apache Spark."""

__version__ = "0.1.0"
