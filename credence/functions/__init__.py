"""Column expressions: pure, JVM-side building blocks with no Spark action."""
