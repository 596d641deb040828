"""Structured Streaming jobs that keep result tables up to date.

Updates can arrive weeks late and must not be dropped, so no job uses a watermark. State that is
comparable in size to the input is stored in tables rather than in Spark's state store.
"""
