"""A Merkle manifest of a corpus: one digest for all documents, and a proof for each.

H is the SHA-256 of its inputs put together, in hex.  A document's leaf is the
H of its fields.  The leaves of a source, by id, are gathered in runs of
``FAN_OUT``; each run becomes its H, level by level, until one node is left.  The
sources' last nodes, by source, are gathered in the same way up to the root.

Each run is stored as one row: its nodes' digests, and a link to the run that
its own H belongs to.  A recursive query lets every document climb these links
with the digest of its text as it is now, and tells whether it reaches the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.common import stored

FAN_OUT = 16
DIGEST = 64  # hex digits
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Number of the tree whose leaves are the sources' last nodes; sources count from 1.
TOP = 0

CLIMB_SQL = """
WITH RECURSIVE climb (tree, at, step, up_tree, up_level, up_at, place, folded) AS (
  SELECT tree, at, 0, up_tree, up_level, up_at, place, delivered FROM {leaves}
  UNION ALL
  SELECT c.tree, c.at, c.step + 1, r.up_tree, r.up_level, r.up_at, r.place,
         sha2(concat(left(r.digests, c.place * {digest}), c.folded, substr(r.digests, c.place * {digest} + {digest} + 1)), 256)
  FROM climb c JOIN {runs} r ON c.up_tree = r.tree AND c.up_level = r.level AND c.up_at = r.at
)
SELECT * FROM climb
"""


def field(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(text: Column | None = None) -> Column:
    """H of a document's fields: bytes, a colon and the value each, or a dash for null."""
    return F.sha2(F.concat(*[field(F.col(c) if c != "text" or text is None else text) for c in FIELDS]), 256)


def numbered(df: DataFrame, order: list[str], within: list[str]) -> DataFrame:
    """``df`` with ``at``, each row's place in its group from 0 on, and ``n``, the group's size.

    The table is sorted as a whole, so a group of any size is numbered in parallel.
    """
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()))
    placed = placed.withColumn("piece", F.shiftright("row", 33))
    group = Window.partitionBy(*within)
    before = F.sum("rows").over(group.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    pieces = placed.groupBy(*within, "piece").agg(F.count("*").alias("rows"), F.min("row").alias("first")).select(
        *within, "piece", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("n")
    )
    return placed.join(pieces, [*within, "piece"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "piece", "shift")


def links(level: Column, n_trees: int) -> list[Column]:
    """The run that a node belongs to, and its place there; all null for the root."""
    inner, top = F.col("n") > 1, (F.col("tree") != TOP) & F.lit(n_trees > 1)
    number = F.when(inner, F.col("at")).when(top, F.col("tree") - 1)
    return [
        F.when(inner, F.col("tree")).when(top, F.lit(TOP)).cast("long").alias("up_tree"),
        F.when(inner, level + 1).when(top, F.lit(1)).cast("int").alias("up_level"),
        F.floor(number / FAN_OUT).alias("up_at"),
        (number % FAN_OUT).cast("int").alias("place"),
    ]


def build_levels(nodes: DataFrame, n_trees: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs above ``nodes`` (tree, at, n, digest), level by level, and each tree's last node."""
    levels, last = [], [nodes.where("n = 1").select("tree", "digest")]
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        run = F.array_sort(F.collect_list(F.struct("at", "digest")))
        runs = nodes.where("n > 1").groupBy("tree", F.ceil(F.col("n") / FAN_OUT).alias("n"), F.floor(F.col("at") / FAN_OUT).alias("run")).agg(run.alias("nodes"))
        runs = runs.select("tree", "n", F.col("run").alias("at"), F.array_join("nodes.digest", "").alias("digests"))
        level = F.lit(len(levels) + 1)
        nodes = stored(runs.select("tree", "at", "n", "digests", F.sha2("digests", 256).alias("digest"), level.alias("level"), *links(level, n_trees)))
        levels.append(nodes)
        last.append(nodes.where("n = 1").select("tree", "digest"))
        most = -(-most // FAN_OUT)
    ends = last[0]
    for x in last[1:]:
        ends = ends.unionByName(x)
    return levels, ends


def siblings() -> Column:
    """A run's digests without the one at ``place``."""
    cut = F.col("place") * DIGEST
    return F.concat(F.left("digests", cut), F.substr("digests", cut + DIGEST + 1))


def climb(leaves: DataFrame, runs: DataFrame) -> DataFrame:
    """Every leaf's way to the root: one row per step, with the digest that its delivered text folds to."""
    spark = leaves.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # rows grow with the documents, levels with their logarithm
    try:
        return stored(spark.sql(CLIMB_SQL.format(leaves="{leaves}", runs="{runs}", digest=DIGEST), leaves=leaves, runs=runs))
    finally:
        spark.conf.set(limit, before)


def audit(docs: DataFrame, delivered_text: Column, changed: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check against it each document as it was delivered.

    ``delivered_text`` is the text to check where ``changed`` is true; elsewhere the
    manifest's own text is checked.  Returns one row per input row: ``doc_id``,
    ``leaf``, ``subroot`` (its source's last node), ``root``, ``proof_sha256`` (H of the
    siblings on its way up), ``folded_root`` and ``verified``.  Nulls are fields of
    their own kind, null sources a source, repeated ids are ordered by their leaf,
    an empty table gives no rows, other columns are not read.  Needs a checkpoint folder.
    """
    own = leaf_digest()
    hashed = stored(docs.select("doc_id", "source", own.alias("digest"), F.when(changed, leaf_digest(delivered_text)).alias("altered")))
    sources = numbered(hashed.select("source").distinct(), ["source"], []).select(F.col("source").alias("name"), (F.col("at") + 1).alias("tree"))
    trees = stored(sources)
    n_trees = trees.count()
    leaves = hashed.join(trees, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    leaves = numbered(leaves, ["tree", "doc_id", "digest"], ["tree"])
    leaves = stored(leaves.select("*", F.coalesce("altered", "digest").alias("delivered"), *links(F.lit(0), n_trees)))

    levels, subroots = build_levels(leaves, n_trees)
    subroots = stored(subroots)
    top = subroots.select(F.lit(TOP).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(n_trees).cast("long").alias("n"), "digest")
    top_levels, root = build_levels(top, n_trees)
    runs = None
    for x in [*levels, *top_levels]:
        runs = x if runs is None else runs.unionByName(x)
    if runs is None:  # one document, or none
        runs = leaves.select("tree", "at", "n", F.lit("").alias("digests"), "digest", F.lit(1).alias("level"), "up_tree", "up_level", "up_at", "place").limit(0)

    steps = climb(leaves.select("tree", "at", "up_tree", "up_level", "up_at", "place", "delivered"), runs)
    at_run = runs.select(F.col("tree").alias("up_tree"), F.col("level").alias("up_level"), F.col("at").alias("up_at"), "digests")
    link = ["up_tree", "up_level", "up_at"]
    # above its own run, a leaf has the siblings of the run's first leaf
    brood = F.floor(F.col("at") / FAN_OUT).alias("brood")
    above = steps.where((F.col("at") % FAN_OUT == 0) & (F.col("step") > 0)).join(at_run, link)
    above = above.groupBy("tree", brood).agg(F.array_sort(F.collect_list(F.struct("step", siblings().alias("digests")))).alias("above"))
    above = above.select("tree", "brood", F.array_join("above.digests", "").alias("above"))
    proof = F.sha2(F.concat(F.coalesce(siblings(), F.lit("")), F.coalesce("above", F.lit(""))), 256)
    folded = steps.where("up_tree IS NULL").select("tree", "at", F.col("folded").alias("folded_root"))
    rows = leaves.withColumn("brood", brood).join(at_run, link, "left").join(above, ["tree", "brood"], "left")
    rows = rows.select("tree", "at", "doc_id", F.col("digest").alias("leaf"), proof.alias("proof_sha256")).join(folded, ["tree", "at"])
    rows = rows.join(subroots.withColumnRenamed("digest", "subroot"), "tree")
    top_digest = root.first() if n_trees > 1 else subroots.first()
    rows = rows.withColumn("root", F.lit(top_digest.digest if top_digest else None).cast("string"))
    return rows.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
