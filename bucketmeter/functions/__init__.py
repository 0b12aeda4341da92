"""Column expressions that use only Spark built-ins and are independent of the session time zone.

Parameters typed as plain ``str`` take a SQL expression, usually just a column name.
"""
