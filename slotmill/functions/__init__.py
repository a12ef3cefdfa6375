"""Column expressions shared by the operators: text, time, money, referrers,
app ids and hashing.  All are built-in Spark expressions (no Python UDFs)."""
