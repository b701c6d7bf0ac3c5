"""Real-time retail analytics on Spark: builds tables and reports from app logs and CDC events."""

__version__ = "0.1.0"
