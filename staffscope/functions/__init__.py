"""Column expressions shared by the jobs.  All are built from Spark's native
functions, so they run inside whole-stage code generation."""
