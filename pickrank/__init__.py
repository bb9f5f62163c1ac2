"""Consensus rankings of the stock portfolios that brokers recommend each month, built on Spark."""

__version__ = "0.1.0"
