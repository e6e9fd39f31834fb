"""Station-panel analytics and next-day rain forecasting on PySpark."""
