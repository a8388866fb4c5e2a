"""Delivery-time analytics for an online marketplace, built on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and writers,
and ``model`` the delivery-time regressor. ``plans`` and ``streaming`` combine them into batch and streaming jobs.
"""

__version__ = "0.1.0"
