"""Preparing training text for language models: search, deduplication,
quality filters, mixing, packing, archives, token counts and secret scans.

Each module holds one operator that takes and returns DataFrames;
`jobs` applies them to the stored tables.
"""
