"""Allow or block page addresses by rules and, where no rule fits, by templates learned for each host.

The paths of a host form a tree of segments, which is generalised from the root down. Below
each node, branches whose labelled addresses are blocked about as often as those of their
siblings are merged into a wildcard, so what is known of ``/user/anna/photos`` holds for
``/user/ben/photos`` too. A branch that clearly differs stands alone. One without labels joins
the wildcard only where most addresses of the node have one, since a small part says little of
the rest. A template's purity is smoothed towards that of the node above it, and it is rejected
when the share of blocked addresses reaches a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat.llm.text import stored
from immostat.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Segments with more siblings than this are taken for names of single pages.
MANY_CHILDREN = 20
#: Levels of the tree; what is deeper counts as one segment.
LEVELS = 8
#: Labelled addresses that a branch needs to stand alone, and by how many standard deviations it must differ.
MIN_LABELLED, DEVIATIONS = 5, 2
#: The share of a node's addresses that must be labelled to speak for the others.
KNOWN_SHARE = 0.5
PRIOR_WEIGHT = 5.0
#: The share of blocked addresses to expect where nothing is labelled.
PRIOR_SHARE = 0.2
BLOCK_SHARE = 0.5


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (verdict, host/path) that fits, as a struct (rule, verdict); NULL if none does.

    A rule fits its host and all subdomains, for paths that start with the rule's.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        own, _, rest = rule.partition("/")
        hit = ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{rest}")
        fits = F.when(hit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if fits_broadcast(rows, DEFAULT_BROADCAST_ROWS) else rows


def _purity(above: Column) -> Column:
    """The smoothed share of blocked addresses, and what it lets expect of a branch without labels."""
    share = (F.col("bad") + PRIOR_WEIGHT * above) / (F.col("n") + PRIOR_WEIGHT)
    known = F.col("n") / F.col("size")
    return F.struct(share.alias("share"), (known * share + (1 - known) * PRIOR_SHARE).alias("expected"))


def _next_level(rows: DataFrame) -> DataFrame:
    """Generalise the next segment of all paths: rows (host, plain, template, rest, size, n, bad, purity)."""
    sums = [F.sum(c).alias(c) for c in ("size", "n", "bad")]
    node = ["host", "template"]
    open_ = rows.where(F.size("rest") > 0).withColumn("segment", F.get("rest", F.lit(0)))
    children = open_.groupBy(*node, "segment").agg(*sums, F.first("purity.expected").alias("expected"))
    nodes = children.groupBy(*node).agg(F.count(F.lit(1)).alias("n_children"), *(F.sum(c).alias(f"all_{c}") for c in ("size", "n", "bad")))
    pooled = F.try_divide(F.col("all_bad").cast("double"), F.col("all_n"))
    spread = F.sqrt(pooled * (1 - pooled) / F.greatest("n", F.lit(1)))
    differs = (F.col("n") >= MIN_LABELLED) & (F.abs(F.try_divide(F.col("bad").cast("double"), F.col("n")) - pooled) > DEVIATIONS * spread)
    known = F.col("all_n") >= KNOWN_SHARE * F.col("all_size")
    merged = (F.col("n_children") > 1) & ~F.coalesce(differs, F.lit(False)) & ((F.col("n_children") > MANY_CHILDREN) | (F.col("n") > 0) | known)
    named = stored(rows.sparkSession, children.join(_small(nodes), node).withColumn("name", F.when(merged, "*").otherwise(F.col("segment"))), "branches")
    purity = named.groupBy(*node, "name").agg(*sums, F.first("expected").alias("expected")).select(*node, "name", _purity(F.col("expected")).alias("purity"))
    names = named.select(*node, "segment", "name").join(_small(purity), [*node, "name"])
    grown = open_.drop("purity").join(_small(names), [*node, "segment"]).select(
        "host", "plain", F.concat_ws("/", "template", "name").alias("template"), F.slice("rest", 2, LEVELS).alias("rest"), "size", "n", "bad", "purity"
    )
    return rows.where(F.size("rest") == 0).unionByName(grown)


def templates(addresses: DataFrame) -> DataFrame:
    """Templates of all paths: rows (host, plain, template, share) from rows (host, plain, blocked, is_page), where ``blocked`` may be NULL.

    ``plain`` is a path with ``*`` for every number. Labels may be of addresses that are pages as well, so pages alone make the size.
    """
    paths = addresses.groupBy("host", "plain").agg(F.greatest(F.count_if("is_page"), F.count("blocked")).alias("size"), F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
    parts = F.split("plain", "/")
    deep = F.concat(F.slice(parts, 2, LEVELS - 1), F.array(F.array_join(F.slice(parts, LEVELS + 1, F.size(parts)), "/")))
    rest = F.when(F.size(parts) > LEVELS + 1, deep).otherwise(F.slice(parts, 2, LEVELS))
    sums = (F.sum(c).alias(c) for c in ("size", "n", "bad"))
    hosts = paths.groupBy("host").agg(*sums).select("host", _purity(F.lit(PRIOR_SHARE)).alias("purity"))
    rows = paths.withColumns({"template": F.lit(""), "rest": rest}).join(_small(hosts), "host")
    while True:
        rows = stored(addresses.sparkSession, rows, "templates")
        if rows.where(F.size("rest") > 0).isEmpty():
            return rows.select("host", "plain", "template", F.col("purity.share").alias("share"))
        rows = _next_level(rows)


def judge(
    pages: DataFrame, rules: list[tuple[str, str]], id_column: str = "page_id", url_column: str = "url", labels: DataFrame | None = None,
) -> DataFrame:
    """A verdict for every address: id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``blocked_share``.

    The longest fitting rule decides. Elsewhere the share of blocked addresses of the
    address's template does; it is learned from the addresses that rules decide and from
    ``labels``, rows (url, blocked) with 1 for a bad address; rows with a NULL are passed over.
    A NULL url has an empty host and path; repeated rows each get a verdict.
    """

    def parted(rows: DataFrame, url: str, *columns: Column) -> DataFrame:
        split = rows.select(*columns, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
        return split.withColumn("plain", F.regexp_replace("path", "[0-9]+", "*"))

    own = parted(pages, url_column, F.col(id_column).alias("id")).withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    known = own.select("host", "plain", (F.col("fit.verdict") == "block").cast("int").alias("blocked"), F.lit(True).alias("is_page"))
    if labels is not None:
        labelled = labels.where("url IS NOT NULL AND blocked IS NOT NULL")
        known = known.union(parted(labelled, "url", F.col("blocked").cast("int").alias("blocked")).select("host", "plain", "blocked", F.lit(False)))
    learned = F.when(F.col("share") >= BLOCK_SHARE, "block").otherwise("allow")
    return own.join(_small(templates(known)), ["host", "plain"]).select(
        F.col("id").alias(id_column), "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict"), "template", F.col("share").alias("blocked_share")
    )
