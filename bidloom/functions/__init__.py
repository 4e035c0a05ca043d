"""Row-level Column expressions used by the operators. All are evaluated in the JVM."""
