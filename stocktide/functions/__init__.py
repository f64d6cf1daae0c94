"""Column expressions and date arithmetic shared by the operators. Expressions use only Spark built-ins."""
