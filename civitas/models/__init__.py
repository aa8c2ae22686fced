"""Spark ML models over the warehouse tables: sentiment, closure and popularity."""
