"""Preparing text for training language models: scoring, filtering, deduplicating and encoding.

Each module holds one operator that takes and returns DataFrames and can be used alone; ``jobs``
applies them to a folder of tables.
"""
