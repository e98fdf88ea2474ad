"""Column expressions. Only the YAML readers use Python UDFs; everything else runs in the JVM."""
