"""Iterative link ranking with the project's unnormalised rule.

For a bag (or set) of edges E and out-degree deg(u) counted in E::

    V0       = sources of E,                 r0(u) = 1.0
    r(t+1,v) = damping * SUM(r(t,u) / deg(u) for (u,v) in E, u ranked in t) + reset

Only vertices that receive a contribution are ranked in the next round, so
vertices drop out round by round; rank that reaches a sink is not passed on;
nothing is normalised. Repeated links weigh more in bag mode and count once in
set mode. Self-loops are ordinary edges.

How it runs on Spark
--------------------
* Ids are turned into fixed-width keys (see :mod:`linkrank.functions.keys`),
  so each round shuffles small rows instead of long IRIs.
* Repeated links are folded into one weighted edge ``w = n / deg`` (bag) or
  ``1 / deg`` (set) before the loop: the cached link table holds distinct
  pairs only.
* The link table is hash-partitioned by source into ``partitions`` parts
  (by default about one per million edges), sorted within each part and
  cached. The ranks that come out of a round's
  aggregation are hash-partitioned by the same key with the same count, so
  the per-round join moves no link rows: the only shuffle of a round is the
  contributions' (after map-side partial sums).
* Hub sources, whose link-table rows would keep one core busy after the others are
  done (more than a core's fair share, and at least ``hub_min_edges``), are split off. Their edges stay spread by
  (source, target) and meet their ranks through a broadcast of at most
  ``2 * partitions`` rows: a size bound that holds by construction, since
  hub degrees sum to at most the edge count.
* Ranks are checkpointed to the session's shared checkpoint folder every few
  rounds, which bounds plan depth and the recomputation after a lost executor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.keys import decode_dictionary, is_integral, key_parts, key_width
from linkrank.session import checkpoint_dir, shuffle_partitions

DAMPING = 0.85
RESET = 0.15
ROUNDS = 10


@dataclass
class RankGraph:
    """A link table prepared for ranking; loop-invariant and cached."""

    edges: DataFrame          # where ids are read back from (the caller's edges or ``ids``)
    src: str
    dst: str
    group: list[str]          # columns that partition the graph into independent graphs
    s: list[str]              # source key columns
    d: list[str]              # target key columns
    v: list[str]              # rank key columns
    partitions: int
    distinct: bool
    pairs: DataFrame          # (*group, *s, *d, n), released once the link tables are built
    degrees: DataFrame        # (*group, *s, deg), cached
    cold: DataFrame           # (*group, *s, *d, w, n), partitioned and sorted by (*group, *s)
    hot: DataFrame | None     # (*group, *s, *d, w, n) of hub sources
    hot_keys: DataFrame | None  # (*group, *v) of hub sources, at most 2 * partitions rows
    integral: bool

    def release(self) -> None:
        for df in (self.pairs, self.degrees, self.cold, self.hot):
            if df is not None:
                df.unpersist()


HUB_MIN_EDGES = 1_000_000
# Without an explicit partition count, the link table gets about this many
# rows (folded links) per partition (a few tens of megabytes of fixed-width
# rows), and at least one partition per core.
EDGES_PER_PARTITION = 1_000_000


def loop_partitions(spark, edges: int) -> int:
    """Partition count of the link table for ``edges`` edges."""
    cores = spark.sparkContext.defaultParallelism
    wanted = -(-edges // EDGES_PER_PARTITION)
    return max(cores, wanted)


def prepare(edges: DataFrame, src: str = "src", dst: str = "dst", by: Sequence[str] = (),
            distinct: bool = False, partitions: int | None = None,
            hub_min_edges: int = HUB_MIN_EDGES, ids: DataFrame | None = None,
            dedupe_on: str | None = None, times: str | None = None,
            both: bool = False) -> RankGraph:
    """Fold, weight, split and cache the links of ``edges`` for the rank loop.

    A source is a hub when its rows in the link table (its distinct targets)
    exceed what one core has to do in a round anyway (``rows / cores``; half a
    partition's share where there are fewer partitions) and also
    ``hub_min_edges``; below that its task ends with the others, and splitting
    would only add a checkpoint and a small job per round.

    ``ids`` optionally names another DataFrame with the same ``src``/``dst``
    columns to read string ids back from; any table with the same set of ids
    will do.

    ``dedupe_on`` names a column whose equal values mark copies of one edge
    (a redelivered line): each counts once. Copies are removed on the
    fixed-width keys, so no id string is shuffled for it, and the raw edges
    then also serve to read ids back.

    ``times`` names a column of whole numbers that say how many equal edges a
    row stands for.

    ``both`` adds the weight ``u`` that a link has when each distinct link counts once.
    """
    spark = edges.sparkSession
    group = list(by)
    dtype = edges.schema[src].dataType
    if type(edges.schema[dst].dataType) is not type(dtype):
        raise TypeError("source and target ids must have the same type")
    width = key_width(dtype)
    s = [f"_s{i}" for i in range(width)]
    d = [f"_d{i}" for i in range(width)]
    v = [f"_v{i}" for i in range(width)]

    linked = edges
    for c in (src, dst):
        if edges.schema[c].nullable:
            linked = linked.where(F.col(c).isNotNull())
    copies = [c for c in (dedupe_on, times) if c]
    encoded = linked.select(
        *copies, *group,
        *[p.alias(k) for p, k in zip(key_parts(dtype, F.col(src)), s)],
        *[p.alias(k) for p, k in zip(key_parts(dtype, F.col(dst)), d)])
    if dedupe_on:
        encoded = encoded.distinct()
    repeats = F.sum(times) if times else F.count(F.lit(1))
    pairs = encoded.groupBy(*group, *s, *d).agg(repeats.alias("n")).persist()
    deg_col = F.count(F.lit(1)) if distinct else F.sum("n")
    # deg is the rank divisor; rows is what a source puts into the link table
    # (its distinct targets), which is what can overload a partition.
    degrees = pairs.groupBy(*group, *s).agg(deg_col.cast("bigint").alias("deg"),
                                            F.count(F.lit(1)).alias("rows")).persist()

    stats = degrees.agg(F.sum("rows").alias("total"), F.max("rows").alias("top")).first()
    total, top = (stats["total"] or 0), (stats["top"] or 0)
    n = partitions or loop_partitions(spark, total)
    threshold = max(total / min(2.0 * n, spark.sparkContext.defaultParallelism), float(hub_min_edges))

    weight = ((F.lit(1.0) if distinct else F.col("n").cast("double")) / F.col("deg")).alias("w")
    weights = [weight, "n", *([(F.lit(1.0) / F.col("rows")).alias("u")] if both else [])]
    cols = [*group, *s, *d]
    hot = hot_keys = None
    if total and top > threshold:
        hot_deg = degrees.where(F.col("rows") > F.lit(threshold))
        hot_keys = hot_deg.select(*group, *[F.col(a).alias(b) for a, b in zip(s, v)])
        cold_pairs = pairs.join(F.broadcast(hot_deg.select(*group, *s)), [*group, *s], "left_anti")
        hot = (pairs.join(F.broadcast(hot_deg), [*group, *s])
               .select(*cols, *weights).persist())
    else:
        cold_pairs = pairs
    # The hash layout by source is the last step, so the cache keeps exactly it.
    cold_deg = degrees.where(F.col("rows") <= F.lit(threshold)) if hot is not None else degrees
    cold = (cold_pairs
            .join(cold_deg, [*group, *s])
            .select(*cols, *weights)
            .repartition(n, *group, *s)
            .sortWithinPartitions(*group, *s))
    cold = cold.persist()
    # Materialise the link tables now: a cache reports its hash partitioning
    # to later plans only once it is built, and the rounds are planned before
    # any of them runs. The folded pairs are then no longer needed.
    with shuffle_partitions(spark, n):
        cold.count()
        if hot is not None:
            hot.count()
    pairs.unpersist()
    return RankGraph(edges=edges if ids is None else ids, src=src, dst=dst, group=group,
                     s=s, d=d, v=v, partitions=n, distinct=distinct, pairs=pairs,
                     degrees=degrees, cold=cold, hot=hot, hot_keys=hot_keys,
                     integral=is_integral(dtype))


def _param(value: float | str) -> Column:
    return F.col(value) if isinstance(value, str) else F.lit(float(value))


def initial(g: RankGraph) -> DataFrame:
    """Round 0: every source ranked 1.0, as ``(*group, *v, rank)``."""
    return g.degrees.select(*g.group, *[F.col(a).alias(b) for a, b in zip(g.s, g.v)],
                            F.lit(1.0).alias("rank"))


def vertex_key(g: RankGraph, vertex) -> list[Column]:
    """The key columns (as literals) of one vertex id."""
    return key_parts(g.edges.schema[g.src].dataType, F.lit(vertex))


def hub_ranks(g: RankGraph, ranks: DataFrame) -> DataFrame | None:
    """The ranks of the hub sources as a small local table, or None without hubs.

    There are at most ``2 * partitions`` hubs, so this is a bounded table: it
    is gathered once per round and broadcast to the hub edges, which keeps
    each round's plan referring to the previous ranks only once.
    """
    if g.hot is None:
        return None
    rows = ranks.join(F.broadcast(g.hot_keys), [*g.group, *g.v], "left_semi").collect()
    return ranks.sparkSession.createDataFrame(rows, schema=ranks.schema)


def initial_hub_ranks(g: RankGraph) -> DataFrame | None:
    if g.hot is None:
        return None
    return g.hot_keys.withColumn("rank", F.lit(1.0))


def contributions(g: RankGraph, ranks: DataFrame, hubs: DataFrame | None = None,
                  message: Column | None = None) -> DataFrame:
    """``(*group, *d, c)``: one message per live edge, by default its share
    ``rank * w`` of its source's rank.

    ``ranks`` holds a value per source in column ``rank``; ``message`` may be
    any expression of ``rank``, the edge weight ``w`` and the multiplicity
    ``n``. ``hubs`` holds the current values of the hub sources (see
    :func:`hub_ranks`).
    """
    msg = (F.col("rank") * F.col("w") if message is None else message).alias("c")
    on = [*g.group, *g.s]
    keyed = ranks.select(*g.group, *[F.col(a).alias(b) for a, b in zip(g.v, g.s)], "rank")
    # A sort-merge join against the cached, pre-sorted, co-partitioned link
    # table: no link row moves and only the ranks are sorted. (Left to itself
    # the planner would broadcast a small link table every round.)
    out = g.cold.hint("merge").join(keyed, on).select(*g.group, *g.d, msg)
    if g.hot is not None:
        hub_keyed = hubs.select(*g.group, *[F.col(a).alias(b) for a, b in zip(g.v, g.s)], "rank")
        out = out.unionByName(g.hot.join(F.broadcast(hub_keyed), on).select(*g.group, *g.d, msg))
    return out


def step(g: RankGraph, ranks: DataFrame, hubs: DataFrame | None = None,
         damping: float | str = DAMPING, reset: float | str = RESET) -> DataFrame:
    """One synchronous round: contributions summed per target, then damped."""
    totals = contributions(g, ranks, hubs).groupBy(*g.group, *g.d).agg(F.sum("c").alias("total"))
    return totals.select(*g.group, *[F.col(a).alias(b) for a, b in zip(g.d, g.v)],
                         (F.col("total") * _param(damping) + _param(reset)).alias("rank"))


@dataclass(frozen=True)
class Rule:
    """One setting of the rank rule; ``distinct`` counts each link once."""

    damping: float = DAMPING
    reset: float = RESET
    distinct: bool = False


def initial_by_rules(g: RankGraph, rules: Sequence[Rule]) -> DataFrame:
    """Round 0 under several rules: ``rank`` is a struct with one field per rule."""
    ones = F.struct(*[F.lit(1.0).alias(f"r{i}") for i in range(len(rules))])
    return initial(g).withColumn("rank", ones)


def step_by_rules(g: RankGraph, ranks: DataFrame, hubs: DataFrame | None,
                  rules: Sequence[Rule]) -> DataFrame:
    """:func:`step` under several rules at once: a link carries one message with a share for each.

    The links decide which vertices are ranked, so these are the same under every rule.
    """
    names = [f"r{i}" for i in range(len(rules))]
    shares = F.struct(*[(F.col(f"rank.{name}") * F.col("u" if rule.distinct else "w")).alias(name)
                        for name, rule in zip(names, rules)])
    totals = (contributions(g, ranks, hubs, shares).groupBy(*g.group, *g.d)
              .agg(*[F.sum(f"c.{name}").alias(name) for name in names]))
    damped = F.struct(*[(F.col(name) * F.lit(rule.damping) + F.lit(rule.reset)).alias(name)
                        for name, rule in zip(names, rules)])
    return totals.select(*g.group, *[F.col(a).alias(b) for a, b in zip(g.d, g.v)], damped.alias("rank"))


def materialize(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    With ``partitions``, its shuffles are planned with that many partitions
    (see :func:`linkrank.session.shuffle_partitions`).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if partitions is None:
        return df.checkpoint(eager=True)
    with shuffle_partitions(spark, partitions):
        return df.checkpoint(eager=True)


def decode(g: RankGraph, ranks: DataFrame, extra: Sequence[str] = (),
           sources: bool = False) -> DataFrame:
    """Turn ``(*extra, *group, *v, rank)`` back into ``(*extra, *group, id, rank)``.

    Vertices ranked after round 0 are all targets of edges, so only target ids
    are read back unless ``sources`` asks for round-0 ranks too.
    """
    if g.integral:
        return ranks.select(*extra, *g.group, F.col(g.v[0]).alias("id"), "rank")
    # One dictionary for all groups: a key stands for the same id everywhere.
    cols = [g.src, g.dst] if sources else [g.dst]
    ids = decode_dictionary(g.edges, cols, g.v)
    return ranks.join(ids, g.v).select(*extra, *g.group, "id", "rank")


# When every round must be materialised, a round is cached and the chain of
# cached rounds is cut by a checkpoint this often. (A cached round's plan
# embeds the previous round's adaptive plan twice, initial and final, so plan
# descriptions double with each cached round until the next checkpoint.)
CACHED_CHAIN = 3


class _Rounds:
    """Runs rounds one after another, keeping plans short.

    Without hubs, rounds are chained lazily and checkpointed every few rounds.
    With hubs, whose ranks are gathered after each round, each round is
    cached and every ``CACHED_CHAIN``-th round checkpointed instead; the two
    newest cached rounds are kept.
    """

    def __init__(self, g: RankGraph, damping, reset, checkpoint_every: int,
                 rules: Sequence[Rule] | None = None):
        self.g, self.damping, self.reset = g, damping, reset
        self.every = checkpoint_every
        self.rules = rules
        self.ranks = initial_by_rules(g, rules) if rules else initial(g)
        self.hubs = hub_ranks(g, self.ranks) if rules else initial_hub_ranks(g)
        self.t = 0
        self._held: list[DataFrame] = []

    def advance(self, checkpoint: bool = False) -> DataFrame:
        self.t += 1
        nxt = (step_by_rules(self.g, self.ranks, self.hubs, self.rules) if self.rules
               else step(self.g, self.ranks, self.hubs, self.damping, self.reset))
        each_round = self.g.hot is not None
        every = min(self.every, CACHED_CHAIN) if each_round else self.every
        if checkpoint or self.t % every == 0:
            nxt = materialize(nxt, self.g.partitions)
        elif each_round:
            with shuffle_partitions(nxt.sparkSession, self.g.partitions):
                nxt = nxt.persist()
                nxt.count()
            self._held.append(nxt)
        if self.g.hot is not None:
            self.hubs = hub_ranks(self.g, nxt)
        self.ranks = nxt
        while len(self._held) > 2:
            self._held.pop(0).unpersist()
        return nxt

    def release(self) -> None:
        for df in self._held:
            df.unpersist()
        self._held = []


def iterate(g: RankGraph, rounds: int = ROUNDS, damping: float | str = DAMPING,
            reset: float | str = RESET, checkpoint_every: int = 5,
            keep_rounds: bool = False,
            rules: Sequence[Rule] | None = None) -> tuple[DataFrame, list[DataFrame]]:
    """Run ``rounds`` rounds; return the final keyed ranks (checkpointed) and,
    if asked, every round's keyed ranks. ``rules`` replace ``damping`` and ``reset``."""
    r = _Rounds(g, damping, reset, checkpoint_every, rules=rules)
    history = []
    if keep_rounds:
        r.ranks = materialize(r.ranks, g.partitions)
        history.append(r.ranks)
    for t in range(1, rounds + 1):
        ranks = r.advance(checkpoint=keep_rounds or t == rounds)
        if keep_rounds:
            history.append(ranks)
    if rounds == 0 and not keep_rounds:
        r.ranks = materialize(r.ranks, g.partitions)
    r.release()
    return r.ranks, history


def pagerank(edges: DataFrame, rounds: int = ROUNDS, damping: float | str = DAMPING,
             reset: float | str = RESET, distinct: bool = False, partitions: int | None = None,
             by: Sequence[str] = (), src: str = "src", dst: str = "dst",
             checkpoint_every: int = 5, hub_min_edges: int = HUB_MIN_EDGES,
             ids: DataFrame | None = None, dedupe_on: str | None = None,
             times: str | None = None) -> DataFrame:
    """Ranks after ``rounds`` rounds: ``(*by, id, rank)``, one row per ranked vertex.

    ``distinct`` ranks the set of links instead of the bag. ``by`` names columns
    that split the edges into independent graphs ranked side by side (a dump id,
    a snapshot, a setting); ``damping`` and ``reset`` may name such a column.
    ``times`` names a column with how many equal edges a row stands for.
    ``partitions`` is the number of hash partitions of the link table; by
    default about one per million edges, at least one per core. Each round's aggregation is planned with
    the same count, so the ranks land in the link table's layout.
    """
    g = prepare(edges, src, dst, by, distinct, partitions, hub_min_edges, ids, dedupe_on, times)
    ranks, _ = iterate(g, rounds, damping, reset, checkpoint_every)
    g.release()
    return decode(g, ranks, sources=rounds == 0)


def pagerank_by_rules(edges: DataFrame, rules: Sequence[Rule], rounds: int = ROUNDS,
                      hub_min_edges: int = HUB_MIN_EDGES, dedupe_on: str | None = None) -> DataFrame:
    """:func:`pagerank` under several rules over one link table: ``(id, rank)``, ``rank``
    a struct with the fields ``r0``, ``r1``, ... in the order of ``rules``."""
    g = prepare(edges, hub_min_edges=hub_min_edges, dedupe_on=dedupe_on, both=True)
    ranks, _ = iterate(g, rounds, rules=rules)
    g.release()
    return decode(g, ranks, sources=rounds == 0)


def totals_by_round(edges: DataFrame, rules: Sequence[Rule], rounds: int = ROUNDS,
                    hub_min_edges: int = HUB_MIN_EDGES, dedupe_on: str | None = None) -> DataFrame:
    """``(round, rule, vertices, total_rank, max_rank)`` of every round that ranks a vertex, round 0
    included; ``rule`` numbers ``rules`` from 0. No id is read back for it."""
    g = prepare(edges, hub_min_edges=hub_min_edges, dedupe_on=dedupe_on, both=True)
    _, history = iterate(g, rounds, keep_rounds=True, rules=rules)
    g.release()
    stacked = None
    for t, ranks in enumerate(history):
        sums = [F.struct(F.lit(i).alias("rule"), F.count(F.lit(1)).alias("vertices"),
                         F.sum(f"rank.r{i}").alias("total_rank"), F.max(f"rank.r{i}").alias("max_rank"))
                for i in range(len(rules))]
        part = (ranks.agg(F.array(*sums).alias("sums"))
                .select(F.lit(t).cast("int").alias("round"), F.inline("sums")).where("vertices > 0"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


def pagerank_by_round(edges: DataFrame, rounds: int = ROUNDS, damping: float | str = DAMPING,
                      reset: float | str = RESET, distinct: bool = False,
                      partitions: int | None = None, by: Sequence[str] = (),
                      src: str = "src", dst: str = "dst",
                      hub_min_edges: int = HUB_MIN_EDGES,
                      ids: DataFrame | None = None, dedupe_on: str | None = None) -> DataFrame:
    """Every round's ranks, round 0 included: ``(round, *by, id, rank)``."""
    g = prepare(edges, src, dst, by, distinct, partitions, hub_min_edges, ids, dedupe_on)
    _, history = iterate(g, rounds, damping, reset, keep_rounds=True)
    g.release()
    stacked = None
    for t, r in enumerate(history):
        part = r.select(F.lit(t).cast("int").alias("round"), *r.columns)
        stacked = part if stacked is None else stacked.unionByName(part)
    return decode(g, stacked, extra=("round",), sources=True)


def pagerank_until_converged(edges: DataFrame, tolerance: float = 1e-10, max_rounds: int = 300,
                             damping: float = DAMPING, reset: float = RESET,
                             distinct: bool = False, partitions: int | None = None,
                             src: str = "src", dst: str = "dst",
                             checkpoint_every: int = 10,
                             hub_min_edges: int = HUB_MIN_EDGES,
                             ids: DataFrame | None = None,
                             dedupe_on: str | None = None) -> DataFrame:
    """Run the rule until a round keeps the same ranked set and moves no rank by
    ``tolerance`` or more (or ``max_rounds``): ``(id, rank, rounds)``."""
    def moved(old, new, linking) -> bool:
        return bool((((old > 0) != (new > 0)) | (abs(new - old) >= tolerance)).any())

    g = prepare(edges, src, dst, (), distinct, partitions, hub_min_edges, ids, dedupe_on)
    ranks, t = _rounds_on_arrays(g, max_rounds, damping, reset, moved, lambda changes: not any(changes),
                                 checkpoint_every)
    return decode(g, ranks).withColumn("rounds", F.lit(t).cast("int"))


def pagerank_on_arrays(edges: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING,
                       reset: float = RESET) -> DataFrame:
    """:func:`pagerank` of the bag of ``edges`` for jobs that rank large tables again and again: ``(id, rank)``.

    The links are laid out in arrays first (see :mod:`linkrank.operators.places`), so a
    round sorts and joins nothing. ``rounds`` is at least 1.
    """
    g = prepare(edges)
    ranks, _ = _rounds_on_arrays(g, rounds, damping, reset, lambda *_: None, lambda _: False)
    return decode(g, ranks)


def _rounds_on_arrays(g: RankGraph, most: int, damping: float, reset: float, measure: Callable,
                      settled: Callable[[list], bool], every: int = 10) -> tuple[DataFrame, int]:
    """Keyed ranks after ``most`` rounds, or once ``settled``, and the number of rounds; releases ``g``."""
    from linkrank.operators import places

    def rule(total, _):
        return (total > 0) * (total * damping + reset)

    p = places.lay_out(g)
    start = places.start(p, lambda keys, linking: linking.astype(float))
    ranks, t, _ = places.rounds(p, start, lambda _: rule, measure, settled, most, every=every)
    final = places.table(g, p, ranks)
    ranks.unpersist()
    p.release()
    g.release()
    return final, t


def last_recorded_round(spark, state: str) -> int:
    """The last round whose ranks are fully recorded under ``state``, or -1."""
    from pyspark.errors import AnalysisException

    try:
        marks = spark.read.schema("finished int").json(f"{state}/progress")
        last = marks.agg(F.max("finished")).first()[0]
    except AnalysisException:
        return -1
    return -1 if last is None else int(last)


def _record_round(spark, state: str, t: int, ranks: DataFrame, partitions: int) -> DataFrame:
    path = f"{state}/ranks/round={t:05d}"
    with shuffle_partitions(spark, partitions):
        ranks.write.mode("overwrite").parquet(path)
    # The progress mark is written only after the ranks are committed.
    (spark.createDataFrame([(t,)], "finished int").coalesce(1)
     .write.mode("overwrite").json(f"{state}/progress/round={t:05d}"))
    return spark.read.parquet(path)


class OtherState(ValueError):
    """The recorded rounds come from another input or other settings."""


def _claim_state(spark, state: str, settings: str) -> None:
    """Record what the rounds under ``state`` are computed from, or check it."""
    from pyspark.errors import AnalysisException

    try:
        known = spark.read.schema("settings string").json(f"{state}/settings").first()
    except AnalysisException:
        known = None
    if known is None:
        (spark.createDataFrame([(settings,)], "settings string").coalesce(1)
         .write.mode("overwrite").json(f"{state}/settings"))
    elif known["settings"] != settings:
        raise OtherState(f"{state} holds rounds of {known['settings']}, not of {settings}")


def _links_digest(g: RankGraph) -> str:
    """Count and hash sum of the link table, equal for equal inputs in any order."""
    links = g.cold if g.hot is None else g.cold.unionByName(g.hot)
    row = links.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.shiftright(F.xxhash64(*g.s, *g.d, "n"), 20)).alias("h")).first()
    return f"{row['n']} links {row['h'] or 0}"


def pagerank_resumable(edges: DataFrame, state: str, rounds: int = ROUNDS,
                       damping: float = DAMPING, reset: float = RESET, distinct: bool = False,
                       partitions: int | None = None, src: str = "src", dst: str = "dst",
                       hub_min_edges: int = HUB_MIN_EDGES, ids: DataFrame | None = None,
                       dedupe_on: str | None = None, stop_after: int | None = None,
                       state_per_input: bool = False,
                       watch: Callable[[int, DataFrame], None] | None = None) -> DataFrame:
    """:func:`pagerank` that records every finished round under the folder ``state``.

    After each round the ranks and the round number are written durably (ranks
    first, then a progress mark). Started again with the same input and state,
    the job continues after the last recorded round; a finished state is not
    recomputed, and fewer ``rounds`` than recorded give that round's ranks. The
    state names its input and settings; with others the job raises
    :class:`OtherState`, unless ``state_per_input`` gives every input and setting
    a folder of its own below ``state``. ``stop_after`` ends the run after that round (for staged runs).
    ``watch`` gets each round's number and keyed ranks before they are recorded; what it raises breaks
    the run off, and the next run starts with that round.
    Returns ``(id, rank)`` of the last round run.
    """
    spark = edges.sparkSession
    g = prepare(edges, src, dst, (), distinct, partitions, hub_min_edges, ids, dedupe_on)
    try:
        settings = f"{_links_digest(g)}, damping {damping}, reset {reset}, distinct {distinct}"
        if state_per_input:
            state = f"{state}/{hashlib.sha256(settings.encode()).hexdigest()[:16]}"
        _claim_state(spark, state, settings)
        done = min(last_recorded_round(spark, state), rounds if stop_after is None else min(rounds, stop_after))
        if done >= 0:
            ranks = spark.read.parquet(f"{state}/ranks/round={done:05d}")
        else:
            done = 0
            ranks = _record_round(spark, state, 0, initial(g), g.partitions)
        hubs = hub_ranks(g, ranks)
        t = done
        while t < rounds and (stop_after is None or t < stop_after):
            t += 1
            ranks = step(g, ranks, hubs, damping, reset)
            if watch:
                watch(t, ranks)
            ranks = _record_round(spark, state, t, ranks, g.partitions)
            hubs = hub_ranks(g, ranks)
    finally:
        g.release()
    return decode(g, ranks, sources=t == 0)
