"""A bronze, silver and gold lakehouse for the event streams of a music service, built on PySpark."""

__version__ = "0.1.0"
