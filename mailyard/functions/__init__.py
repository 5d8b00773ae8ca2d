"""Column expressions for mail parsing.

Everything here returns a ``Column`` built from Spark's built-in functions, so
parsing runs inside whole-stage code generation on the executors and never
leaves the JVM.
"""
