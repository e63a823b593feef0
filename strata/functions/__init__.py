"""Column expressions built from Spark's built-in functions (all JVM-side)."""

from strata.functions.scalar import *
