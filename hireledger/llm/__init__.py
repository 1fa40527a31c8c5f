"""Text corpus preparation for LLM training: cleaning, deduplication, tokenization and packing.

Nothing else in the library depends on this package. It requires the ``llm`` extra on every node.
"""
