"""Column expressions: cleaning, typing, exact money arithmetic and business rules.

Every function takes and returns ``pyspark.sql.Column`` objects built from
``pyspark.sql.functions``, so they stay inside whole-stage code generation.
"""
