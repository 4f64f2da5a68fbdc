"""Column expressions for codes, dates, numbers and CSV text. All of them run in the JVM."""
