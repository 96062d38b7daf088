"""Customer and sales analytics for a retailer's data lake, written as Spark jobs."""

__version__ = "0.1.0"
