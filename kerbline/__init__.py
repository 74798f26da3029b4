"""Kerbline: road-traffic analytics on PySpark, from camera detections to marts and forecasts."""

__version__ = "0.1.0"
