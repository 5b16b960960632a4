"""Operators on directed graphs, represented as edge tables with ``src`` and ``dst`` columns."""
