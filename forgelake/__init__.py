"""Load, maintain and analyse a code-hosting site's activity events with Spark."""

__version__ = "0.1.0"
