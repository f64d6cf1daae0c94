"""Business logic, implemented as DataFrame transformations.

Operators expect the schemas in ``stocktide.sources.schemas``, with NaN already converted to null.
"""
