"""Geographic context for point locations, computed with Spark.

For every sensor and radius, the library measures how much of each kind of map feature lies
around the sensor, and builds feature vectors, air-quality reports and models on that table.
"""

__version__ = "0.1.0"
