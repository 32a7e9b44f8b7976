"""A Spark data lake and warehouse for video game market data, from raw ingestion to views and analytics."""
