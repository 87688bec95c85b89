"""Builds search documents from a relational film catalogue on Spark and keeps them in sync with it."""
