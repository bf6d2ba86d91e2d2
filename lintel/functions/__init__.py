"""Column expressions built from native Spark functions. Results do not depend on ANSI mode."""
