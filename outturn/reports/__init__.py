"""Finance reports over the silver tables.

Reports aggregate silver rather than gold, so each amount is counted once and unmatched budget
and expense lines are kept. Every report aggregates first, so windows and subtotals run on
summaries whose size is independent of a project's input row count.
"""
