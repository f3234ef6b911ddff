"""Build, deploy and govern a data lake of student registrations with Spark."""

from lakewarden.lake import Lake
from lakewarden.session import open_session
from lakewarden.spec import Column, Feed, TableSpec

__all__ = ["Column", "Feed", "Lake", "TableSpec", "open_session"]
