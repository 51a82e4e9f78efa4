"""Structured Streaming jobs: closed 15-minute buckets, live alert verdicts, bucket upserts."""
