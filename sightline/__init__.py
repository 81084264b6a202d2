"""Sightline computes reporting hierarchies and row-level visibility on Spark."""

from sightline.errors import DataError
from sightline.session import build_session

__all__ = ["DataError", "build_session"]
__version__ = "0.1.0"
