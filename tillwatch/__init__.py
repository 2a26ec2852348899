"""Event analytics for an online shop on PySpark: rankings, login alerts and payment deadlines."""

__version__ = "0.1.0"
