"""Column expressions built from native Spark functions so that they benefit from code generation."""
