"""notaflow: Spark jobs that turn stored technical notes into searchable metadata tables."""

__version__ = "0.1.0"
