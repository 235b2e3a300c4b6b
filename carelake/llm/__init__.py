"""Text corpus preparation for LLM training: extraction, filtering, deduplication, privacy and tokenization.

Operators take and return DataFrames. Unless documented otherwise, each preserves all input rows and columns and
appends its output columns. An output column replaces any input column of the same name; no other name collisions
can occur. Null text is treated as empty, texts are never truncated, and empty input produces an empty result.
"""
