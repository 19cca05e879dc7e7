"""Column expressions shared by the queries; all run inside the JVM."""
