"""Column expressions: text clean-up, attribute mining, prices and dates.

All are built from Spark's native functions so that they run inside
whole-stage code generation, with no Python per row."""
