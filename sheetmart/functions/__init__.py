"""Column expressions for labels, months and numbers. All run in the JVM, without Python UDFs."""
