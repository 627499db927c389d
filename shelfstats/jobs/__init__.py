"""Idempotent batch jobs that read stored tables and publish new ones."""
