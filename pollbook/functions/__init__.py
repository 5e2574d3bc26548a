"""Column expressions shared by the sources and operators. All of them run in the JVM."""
