"""DataFrame -> DataFrame operators.

Modules: ``clean`` (projections, filters, gap filling), ``quality`` (rule flags),
``dedup`` (order-dependent dedup), ``enrich`` (monthly rate join), ``features`` (derived
measures), ``segments`` (segment summaries), ``outliers`` (IQR fences), ``profile``
(reports), ``stack`` (unions and load-order numbering).
"""
