"""Structured Streaming versions of the jobs: results kept current as data lands."""
