"""Reusable relational building blocks for the reports.

* ``labels``        display-text lookups and account names
* ``reconcile``     full joins of two aggregates with zero defaults
* ``aggregates``    conditional counts
* ``cleaning``      cleaning steps and the two cleaning pipelines
* ``distribution``  equal-width histograms and kernel density curves
* ``ranking``       top-k, sorted previews and ranks
* ``numbering``     gap-free row numbers and expansion of counted rows
* ``profiling``     per-column profiles
"""
