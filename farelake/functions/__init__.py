"""Business rules as SQL expressions.

Every function here takes and returns SQL strings rather than ``Column`` objects, so the same rule
can be used in ``selectExpr``, ``where`` and catalog view definitions, which must be SQL.
"""
