"""Activity and heart-rhythm recognition from wearable sensors, on Apache Spark."""

__version__ = "0.1.0"
