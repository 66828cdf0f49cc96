"""Structured Streaming versions of the loads and checks.

Each micro-batch is committed as one store load, so a restart neither drops nor duplicates rows. Arbitrarily late data
is accepted, which rules out watermarks; running totals are therefore kept by day in the stored table rather than in
unbounded operator state. A batch reads back only the days it affects.
"""
