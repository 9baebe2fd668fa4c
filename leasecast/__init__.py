"""Predict the interest level of rental listings with Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and model
fitting, ``sources`` readers and writers, ``plans`` batch jobs and ``streaming`` streaming jobs.
"""

__version__ = "0.1.0"
