"""Column expressions. All run in the JVM; arguments typed `str` are column names or SQL expressions."""
