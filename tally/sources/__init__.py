"""Readers, parsers and writers for the text formats the jobs consume and store."""
