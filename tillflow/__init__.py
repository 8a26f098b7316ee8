"""Change-feed analytics for point-of-sale tills, on Apache Spark."""

__version__ = "0.1.0"
