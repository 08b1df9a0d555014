"""Column expressions that use only built-in Spark SQL functions, so they run inside the JVM."""
