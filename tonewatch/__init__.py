"""Adverse media screening of companies and people against a news feed, built on Spark."""

from tonewatch.rules import Rules
from tonewatch.session import build_session

__all__ = ["Rules", "build_session"]
