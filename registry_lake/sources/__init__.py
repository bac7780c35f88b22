"""Readers: stage tables, raw delivery lines, text files and zip archives."""
