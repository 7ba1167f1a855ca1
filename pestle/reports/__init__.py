"""Business and data-quality reports. Each function is read-only and returns a DataFrame.

Reports that take a ``Gold`` or ``Silver`` run either on a materialized warehouse or on demand from a source. Those
that take a ``Source`` read the operational tables directly, without resolving entities to golden records.
"""
