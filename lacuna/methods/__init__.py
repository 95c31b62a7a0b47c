"""End-to-end analyses of cleaned cells: matrix completion, decomposition, tuning and model training."""
