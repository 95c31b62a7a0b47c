"""Column expressions, and the small NumPy helpers that tasks apply to Arrow batches."""
