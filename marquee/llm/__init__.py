"""Operators that prepare large text collections for model training.

Each module holds one operator; ``queries`` applies them to whole tables.
Texts may be null (treated as empty), ids may be null or repeated, and every
operator returns an empty result for an empty table.
"""
