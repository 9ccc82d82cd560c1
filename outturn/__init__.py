"""Budget-versus-actual analytics for field projects, on Apache Spark."""

__version__ = "0.1.0"
