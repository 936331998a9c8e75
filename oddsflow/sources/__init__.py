"""Readers and writers: landed tables, feed lines, response bodies, sinks."""
