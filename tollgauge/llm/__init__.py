"""Text corpus preparation for LLM training: filtering, deduplication, scoring and packing.

Nothing else in the library depends on this package. Its operators take DataFrames, read only the
columns they specify, and run NumPy over Arrow batches where Spark has no built-in function.
"""
