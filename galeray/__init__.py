"""Generation forecasts and revenue risk for wind and solar portfolios, on Apache Spark."""

__version__ = "0.1.0"
