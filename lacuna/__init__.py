"""Low-rank matrix completion on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from lacuna.errors import AccuracyError, AccuracyWarning, InputError
from lacuna.functions.cells import Holdout
from lacuna.methods.completion import complete
from lacuna.methods.files import complete_files
from lacuna.operators.cleaning import clean_cells
from lacuna.operators.model import Model
from lacuna.plans.matrix import Matrix
from lacuna.plans.recipe import Fit, Recipe
from lacuna.session import build_session

# Pickle task functions by value, so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "AccuracyError",
    "AccuracyWarning",
    "Fit",
    "Holdout",
    "InputError",
    "Matrix",
    "Model",
    "Recipe",
    "build_session",
    "clean_cells",
    "complete",
    "complete_files",
]
