"""PySpark migration, reporting, billing and data-quality jobs for a film-rental chain."""

__version__ = "0.1.0"
