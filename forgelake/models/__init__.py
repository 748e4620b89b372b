"""Models built from the event feed, using Spark ML where training is required."""
