"""Operators that prepare text and web pages as training data for language models."""
