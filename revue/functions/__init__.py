"""Scalar ``Column -> Column`` functions, all built from Spark's native expressions."""
