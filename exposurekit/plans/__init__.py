"""Compositions of the operators into runnable jobs and reports."""
