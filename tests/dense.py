"""Brute-force reference implementations of matrix completion on dense NumPy arrays."""

import math
from collections import Counter, defaultdict

import numpy as np


def clean(triples):
    """Return deduplicated `{(i, j): value}`, dropping invalid cells and those with conflicting values."""
    values_by_cell = defaultdict(set)
    for i, j, value in triples:
        if None not in (i, j, value) and i >= 0 and j >= 0 and math.isfinite(value):
            values_by_cell[i, j].add(value)
    return {
        cell: next(iter(values))
        for cell, values in values_by_cell.items()
        if len(values) == 1
    }


def split(cells, n_folds=10, fold=0):
    """Split cells into training and held-out sets."""
    held_out = {
        (i, j): value
        for (i, j), value in cells.items()
        if (31 * i + 17 * j) % n_folds == fold
    }
    return {
        cell: value for cell, value in cells.items() if cell not in held_out
    }, held_out


def approximate_low_rank(matrix, rank=None, shrinkage=0.0):
    u, sigma, vt = np.linalg.svd(matrix, full_matrices=False)
    return (u * np.maximum(sigma - shrinkage, 0))[:, :rank] @ vt[:rank]


class DenseMatrix:
    """A matrix with a row per observed `i` and a column per `j` up to the maximum (per observed `j` if very wide)."""

    def __init__(self, cells):
        self.row_ids = sorted({i for i, _ in cells})
        self.width = max((j for _, j in cells), default=-1) + 1
        self.column_ids = (
            sorted({j for _, j in cells})
            if self.width > 1000
            else list(range(self.width))
        )
        self.row = {i: index for index, i in enumerate(self.row_ids)}
        self.column = {j: index for index, j in enumerate(self.column_ids)}
        self.listed = self.mask(cells)
        self.values = np.zeros(self.listed.shape)
        for (i, j), value in cells.items():
            self.values[self.row[i], self.column[j]] = value

    def inside(self, i, j):
        return i in self.row and j is not None and 0 <= j < self.width

    def mask(self, cells):
        mask = np.zeros((len(self.row), len(self.column)), dtype=bool)
        for i, j in cells:
            if i in self.row and j in self.column:
                mask[self.row[i], self.column[j]] = True
        return mask

    def estimates(
        self, rank, max_iterations, refill=None, shrink=0.0, tolerance=None, start=None
    ):
        """Return the estimates after 0, 1, ... iterations. By default, every zero entry is imputed."""
        refill = self.values == 0 if refill is None else refill
        shrinkage = shrink * np.linalg.norm(self.values, 2) if shrink else 0.0
        history = [
            (
                approximate_low_rank(self.values, rank, shrinkage)
                if start is None
                else start
            )
        ]
        for _ in range(max_iterations):
            history.append(
                approximate_low_rank(
                    np.where(refill, history[-1], self.values), rank, shrinkage
                )
            )
            if (
                tolerance is not None
                and self.sse(history[-2]) < tolerance * self.listed.sum()
            ):
                break
        return history

    def at(self, estimate, i, j):
        return float(estimate[self.row[i], self.column[j]]) if j in self.column else 0.0

    def answers(self, estimate, requests):
        """Return each in-bounds request with its estimate appended. Each request must end with `i, j`."""
        return [
            (*request, self.at(estimate, *request[-2:]))
            for request in requests
            if self.inside(*request[-2:])
        ]

    def sse(self, estimate):
        return float(((self.values - estimate)[self.values != 0] ** 2).sum())

    def score(self, estimate, held_out):
        """Return the number of in-bounds held-out cells and their mean squared error."""
        squared_errors = [
            (self.at(estimate, *cell) - value) ** 2
            for cell, value in held_out.items()
            if self.inside(*cell)
        ]
        return len(squared_errors), (
            float(np.mean(squared_errors)) if squared_errors else None
        )


def components(matrix, rank):
    """Return U, the singular values and V, signed so that each component's largest-magnitude entry in V is positive."""
    u, sigma, vt = np.linalg.svd(matrix, full_matrices=False)
    n_components = min(rank, int((sigma > 1e-9 * sigma.max()).sum()))
    signs = np.sign(
        vt[np.arange(n_components), np.abs(vt[:n_components]).argmax(axis=1)]
    )
    return (
        u[:, :n_components] * signs,
        sigma[:n_components],
        vt[:n_components].T * signs,
    )


def pad_vectors(vectors):
    """Stack variable-length vectors into a zero-padded matrix, replacing null and non-finite values with 0."""
    matrix = np.zeros((len(vectors), max(map(len, vectors))))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = [
            x if x is not None and math.isfinite(x) else 0.0 for x in vector
        ]
    return matrix


def fold_in(cells, column_factors, row_ids):
    """Compute `i, n_cells, vec` by ridge regression of each row's non-zero cells on the weighted column factors."""
    rank = len(next(iter(column_factors.values())))
    cells_by_row = defaultdict(dict)
    for (i, j), value in cells.items():
        if value != 0 and j in column_factors:
            cells_by_row[i][j] = value
    rows = []
    for i in row_ids:
        design_matrix = np.vstack(
            [*(column_factors[j] for j in cells_by_row[i]), np.eye(rank)]
        )
        targets = [*cells_by_row[i].values(), *np.zeros(rank)]
        rows.append(
            (i, len(cells_by_row[i]), np.linalg.lstsq(design_matrix, targets)[0])
        )
    return rows


def blocks(cells):
    """Return `i, block_id, block_rows, block_cols`, finding connected components by breadth-first search."""
    adjacency = defaultdict(list)
    for i, j in cells:
        adjacency["row", i].append(("column", j))
        adjacency["column", j].append(("row", i))
    visited, result = set(), []
    for start in adjacency:
        if start not in visited:
            visited.add(start)
            component = [start]
            for node in component:
                component.extend(unvisited := set(adjacency[node]) - visited)
                visited |= unvisited
            rows = [index for kind, index in component if kind == "row"]
            result += [
                (i, block_id, len(rows), len(component) - len(rows))
                for block_id in [min(rows)]
                for i in rows
            ]
    return result


def core(cells, min_degree):
    """Return the k-core cells by repeatedly pruning rows and columns with fewer than `min_degree` cells."""
    while True:
        row_counts, column_counts = Counter(i for i, _ in cells), Counter(
            j for _, j in cells
        )
        remaining = {
            (i, j): value
            for (i, j), value in cells.items()
            if min(row_counts[i], column_counts[j]) >= min_degree
        }
        if len(remaining) == len(cells):
            return [(*cell, value) for cell, value in remaining.items()]
        cells = remaining
