"""Exceptions raised or handled by jobs."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions raised in Python for an unreachable store, a missing connector or a failed write.
STORAGE_ERRORS = (Py4JJavaError, PySparkException)


class DataQualityError(RuntimeError):
    """Raised when data fails a quality check and must not be published."""


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, without the JVM stack trace."""
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error
    return str(cause).strip().partition("\n")[0]
