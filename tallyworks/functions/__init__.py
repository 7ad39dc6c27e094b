"""Column expressions: tokenizers, line parsers and numeric helpers, all evaluated in the JVM."""
