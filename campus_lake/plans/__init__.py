"""Business rules as pure DataFrame functions: silver cleaning, data marts, reports, lookups, quality
checks and analyses. Modules also hold reference SQL (DuckDB dialect) stating what each query returns."""
