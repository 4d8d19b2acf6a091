"""Load a song catalogue and listening logs into a validated star schema and analyse it with Spark."""

__version__ = "0.1.0"
