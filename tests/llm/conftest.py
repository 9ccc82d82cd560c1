"""Disable Hypothesis deadlines because property tests compete with Spark for resources."""

from hypothesis import settings

settings.register_profile("corpus", deadline=None, database=None)
settings.load_profile("corpus")
