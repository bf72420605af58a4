"""Loan default modelling, monitoring and governance on Apache Spark."""

__version__ = "0.1.0"
