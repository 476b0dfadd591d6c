"""Column expressions shared by the jobs. All use built-in Spark SQL functions rather than UDFs."""
