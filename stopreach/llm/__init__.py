"""Prepare a text corpus for training language models: clean, deduplicate, score, mix, shard and tokenise it.

Nothing else in the library depends on this package. See ``README.md`` in this directory for a guide.
"""
