"""Filing priorities and portfolio analytics for accounting firms, on Apache Spark."""

from duetide.config import Settings
from duetide.session import build_session

__all__ = ["Settings", "build_session"]
