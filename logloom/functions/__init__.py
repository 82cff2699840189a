"""Column expressions: tokenizer, routers, wire codecs and line formats, all evaluated in the JVM."""
