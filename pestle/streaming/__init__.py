"""Structured Streaming jobs that update fact tables and aggregates as source files arrive."""
