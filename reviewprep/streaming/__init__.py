"""Structured Streaming jobs fed by review shards landing in a folder.

Every job reads the landing folder as a file stream with the known review schema, keeps its
progress in a checkpoint folder, and writes its results so that replaying a micro-batch after
a failure or restart changes nothing.
"""
