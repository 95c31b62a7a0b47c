"""Spark execution plans for low-rank fitting. `matrix.Matrix` is the entry point and selects a plan by size.

used columns         per step                                  module
few                  one scan that sums a Gram matrix          narrow
vectors fit in RAM   one scan against broadcast vectors        wide, broadcast
any number           fully distributed joins and sums          wide, joined
"""
