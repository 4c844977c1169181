"""Row-level helpers that take and return Spark SQL strings, so execution stays in the JVM."""
