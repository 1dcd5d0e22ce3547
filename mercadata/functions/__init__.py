"""Column expressions: pure ``Column -> Column`` building blocks that stay inside the JVM."""
