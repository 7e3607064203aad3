"""Column expressions shared by the operators and jobs (all JVM-side built-ins)."""
