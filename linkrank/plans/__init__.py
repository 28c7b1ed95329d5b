"""One function per job, each ``(spark, folder) -> DataFrame`` over the tables in ``folder``.

* :mod:`~linkrank.plans.dump` - the triple dump: edges, graph tables, ranks, reports
* :mod:`~linkrank.plans.crawl` - the crawl link table: ranks, degrees, top lists, categories
* :mod:`~linkrank.plans.resources` - the resource dictionary and id encoding
* :mod:`~linkrank.plans.rank_files` - earlier rank dumps: parsing, quarantine, top 3
* :mod:`~linkrank.plans.snapshots` - monthly link snapshots: merge, differences, rank change
* :mod:`~linkrank.plans.profiles` - approximate profiles and samples
* :mod:`~linkrank.plans.reach` - reach, components, label spreading, normalised ranks, embeddings
* :mod:`~linkrank.plans.jobs` - the command-line jobs
"""
