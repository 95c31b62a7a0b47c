"""DataFrame operators on cells, rows, requests and models. None of them fits a model."""
