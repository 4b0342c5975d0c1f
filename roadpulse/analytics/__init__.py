"""Analytics built on the detectors, implemented as DataFrame transformations.

Unless documented otherwise, `reports` are position reports without nulls, and duplicate reports
are counted once per occurrence.
"""
