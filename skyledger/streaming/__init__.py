"""Structured Streaming jobs that update stored tables as files arrive in an input table.

Readings can arrive months or years late and must still be processed, so no job uses a watermark.
Small aggregates are kept in Spark's state store. State that would be too large for it, such as
per-reading or per-day rows, is merged into the stored table instead.
"""
