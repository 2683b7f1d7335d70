"""Column expressions shared by the cleaning steps. All run inside the JVM."""
