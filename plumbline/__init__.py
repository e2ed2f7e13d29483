"""Plumbline: data-quality monitoring on Spark, from file ingestion to incident diagnosis."""

from plumbline.records import Run
from plumbline.session import build_session

__all__ = ["Run", "build_session"]
