"""tickerwake: how stocks moved after an account first named them.

The package reads landed social-post timelines and daily price bars, finds
each author's first mention of each cashtag ticker, and measures the high,
low, close and open returns from the first bar on or after that day to the
latest bar.  Every step is a DataFrame -> DataFrame function so Spark plans
the whole job; the ``plans`` package wires them into batch jobs and the
``streaming`` package keeps the same tables current from landing streams.
"""

__version__ = "0.1.0"
