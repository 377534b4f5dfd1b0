"""Column expressions built from native Spark functions: cleaning, business rules, Gold formats."""
