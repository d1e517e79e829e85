"""Structured Streaming jobs: continuous ingest, silver upsert, the live daily summary and
incident alerts. Each keeps its progress in a checkpoint folder and can stop and resume."""
