"""Column expressions shared by the operators (all built-in Spark SQL)."""

from worklens.functions.columns import *
