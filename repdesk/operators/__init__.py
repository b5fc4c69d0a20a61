"""Reusable DataFrame operators: de-duplication, bounded broadcasts, as-of
lookups, top-k, distributed ranking, calendars, graphs and sessions."""
