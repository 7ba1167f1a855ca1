"""Registry of ready-to-run queries, keyed by name."""

from __future__ import annotations

import inspect

from pestle.queries import audits, business, dimensions, facts, history, loads, marts

QUERIES = {
    name: function
    for module in (audits, business, dimensions, facts, history, loads, marts)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
