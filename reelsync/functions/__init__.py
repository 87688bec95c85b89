"""Column expressions. All use built-in Spark functions, so they run entirely in the JVM."""
