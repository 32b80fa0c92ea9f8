"""Readers for review tables, CSV shards and JSON lookups, and the CSV split writer."""
