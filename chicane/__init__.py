"""Race analytics on Spark: from timing data to driver features, winner models and ranked picks."""

__version__ = "0.1.0"
