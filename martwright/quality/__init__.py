"""Data quality: reusable checks, the standard suite, profiling and diagnostics."""
