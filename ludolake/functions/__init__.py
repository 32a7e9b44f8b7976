"""Column expressions. All are built from Spark SQL functions, so rows never leave the JVM."""
