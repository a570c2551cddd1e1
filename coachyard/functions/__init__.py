"""Column expressions for feed values, times, numbers and names, all evaluated inside the JVM."""
