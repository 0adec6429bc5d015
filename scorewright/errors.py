"""Library exceptions and convergence warnings."""

import logging


class UnusableDataError(ValueError):
    """Raised when the input data is unsuitable for the requested job."""


def warn_not_converged(algorithm: str, reason: str) -> None:
    """Warn that an iterative algorithm stopped before converging and returns its best result."""
    logging.getLogger("scorewright").warning(
        "%s has not converged: %s", algorithm, reason
    )
