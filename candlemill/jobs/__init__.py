"""Idempotent batch jobs that populate and maintain stored tables."""
