"""Column expressions built from Spark's built-in functions (they stay inside whole-stage codegen)."""
