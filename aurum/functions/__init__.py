"""Column expressions: JVM-side built-ins, plus one Arrow-batched similarity UDF."""
