"""Incremental versions of the cleaning and churn jobs on Structured Streaming."""
