"""Column expressions shared by the jobs: tokenizers, time fields, rendering."""
