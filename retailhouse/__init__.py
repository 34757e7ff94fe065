"""A retail order-line warehouse on Apache Spark.

Raw order lines arrive as monthly loads. They are appended to an append-only
bronze history, cleaned and typed into silver with auditable quality flags,
and modelled into a gold star schema (five dimensions and a sales fact).
KPI views, parameterised reports and analytic queries read the star.

Every operator is a function from DataFrames to a DataFrame, built from
Spark's own relational operators so that Catalyst plans it and it runs
distributed. Reading and writing tables sit in :mod:`retailhouse.plans`.
"""

__all__ = ["schemas"]
