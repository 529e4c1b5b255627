"""Native column expressions for row-level arithmetic and string matching, evaluated in the JVM."""
