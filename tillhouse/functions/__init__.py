"""Row-level rules, written with built-in expressions so that they run inside the JVM."""
