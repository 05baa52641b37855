"""Column expressions shared by the operators. All run in the JVM and are independent of the session time zone."""
