"""Column expressions for parsing raw text and for price arithmetic. All of them run in the JVM."""
