"""Readers and writers for the data formats used in a migration."""
