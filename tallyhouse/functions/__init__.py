"""Column expressions for text, numbers, dates, JSON and partition paths. All run in the JVM, without Python UDFs."""
