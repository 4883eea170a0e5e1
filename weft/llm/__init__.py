"""Preparation of training text: extraction, filtering, deduplication, tokenization and sharding.

Each module holds one operator with a general interface; ``jobs`` applies them to a folder of tables.
"""
