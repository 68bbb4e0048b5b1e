"""Find, explain and forecast weekly hotspots in geolocated incident reports with Apache Spark."""

__version__ = "0.1.0"
