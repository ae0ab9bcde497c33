"""Transform raw CSV feeds into validated summary tables with Apache Spark."""

__version__ = "0.1.0"
