"""linkrank: ranking entities in large link graphs with Apache Spark.

Link dumps (triple lines) and crawl link tables become edge, degree and
adjacency tables, iterative link-based ranks, top lists and profiles, all as
DataFrame plans. See the README for the rank rule and the layout.
"""

__version__ = "0.1.0"
