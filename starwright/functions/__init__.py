"""Column expressions for cleaning, parsing and exact arithmetic; all run in the JVM."""
