"""Bronze, silver and gold Apache Spark jobs for a video service's viewing data."""

from playlake.lake import Lake
from playlake.runtime.session import build_session

__all__ = ["Lake", "build_session"]
