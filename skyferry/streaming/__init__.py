"""Streaming jobs that incrementally update tables from spools, load files, source rows or stored facts.

Archive data can arrive out of order and arbitrarily late, so no job sets a watermark that would drop rows.
"""
