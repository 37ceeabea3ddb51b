"""Export a work-tracking database and validate its migration with Spark."""

__version__ = "0.1.0"
