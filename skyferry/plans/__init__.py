"""Batch jobs that combine sources and operators, update files or the store, and report their results."""
