"""Structured Streaming jobs: feed upserts, CSV drop ingestion, live monthly attrition."""
