"""Retail analytics on Spark: invoice cleaning, segmentation, basket analysis and reporting."""

__version__ = "0.1.0"
