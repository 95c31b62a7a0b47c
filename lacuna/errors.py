"""Exceptions and warnings raised by the library."""


class InputError(ValueError):
    """The data, a setting or an output path is invalid for the requested job."""


class AccuracyWarning(RuntimeWarning):
    """An iterative solver reached its iteration limit before converging to the requested accuracy."""


class AccuracyError(RuntimeError):
    """A model was requested from a fit that did not reach the required accuracy."""
