"""Column expressions for dates, money, text search and parsing. All of them run inside the JVM."""
