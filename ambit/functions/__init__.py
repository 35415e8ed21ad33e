"""Column expression builders.

Most functions here take and return Spark SQL strings, for use in `selectExpr`, `where` or `F.expr`.
Operands are column names or parenthesised expressions. Geometry expressions have hundreds of terms:
as strings they reach Catalyst in one call and compile to the same JVM code as `Column` arithmetic.
"""
