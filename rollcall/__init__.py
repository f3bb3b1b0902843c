"""Reconcile a patient registry with a demographic lookup service, on Apache Spark."""

from rollcall.session import get_session
from rollcall.settings import Settings

__all__ = ["Settings", "get_session"]
