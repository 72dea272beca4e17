"""Batch jobs that orchestrate the read, transform, write and publish steps."""
