"""Readers for operational tables, and storage and export for warehouse tables."""
