"""Spark SQL expression builders. All row-level logic is defined here and runs in the JVM."""
