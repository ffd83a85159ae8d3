"""Column expressions shared by the operators; every one is a built-in Spark expression."""

from exposurekit.functions.expressions import *
