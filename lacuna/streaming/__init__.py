"""Structured Streaming jobs that incrementally update cells, factors, predictions and error metrics.

Input data can arrive arbitrarily late, so no job uses a watermark and late rows are never dropped.
"""
