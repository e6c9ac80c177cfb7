"""Reusable column expressions; all are built-in Spark expressions, so they stay
inside whole-stage code generation."""
