"""Column expressions, all evaluated in the JVM.

Arguments are column names or SQL expressions, passed as strings. No function here depends on the
session's time zone, locale or ANSI mode.
"""
