"""Load, maintain and analyse scraped product catalogs on Apache Spark."""

__version__ = "0.2.0"
