"""Filtering pages by their address: rules for hosts and paths, then a tree of path templates.

Rules decide the addresses they fit. For the others, each host's paths form a
tree. Variable segments, such as numbers, become wildcards. Branches that look
like their siblings, in what follows below them and in how many labelled pages are
bad, are merged, so that their labels count together. A branch without labels says nothing about
its pages, so it isn't merged with labelled ones, unless it is rare. A template is
rejected if the share of bad pages among its labelled ones, smoothed towards the share overall, is high.
All of it is Spark expressions, joins and sums; the tree holds one row for each
distinct template, not for each page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebalance.llm.skew import lookup, saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A to Z lower-cased, and the path; both empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, UPPER, UPPER.lower()), path


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule, such as ``example.org/en/``, fits its host, all subdomains, and paths that start with its own.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _general(segment: Column) -> Column:
    """A segment with its variable part made a wildcard; a file's ending stays."""
    ending = F.regexp_extract(segment, r"\.[A-Za-z]{1,5}$", 0)
    stem = F.regexp_replace(segment, r"\.[A-Za-z]{1,5}$", "")
    wildcard = (
        F.when(stem.rlike("^[0-9]+$"), "<number>")
        .when(stem.rlike("^[0-9a-fA-F-]{8,}$"), "<code>")
        .when(stem.rlike("[0-9%]") | (F.length(stem) > 20) | stem.rlike("[-_][^-_]+[-_]"), "<name>")
    )
    return F.concat(F.coalesce(wildcard, stem), ending)


def templates(pages: DataFrame, *, depth: int = 4, rare: int = 5, alike: float = 0.25) -> DataFrame:
    """The template of each distinct path shape.

    ``pages`` has ``host``, ``shape`` (an array of generalised segments) and ``bad`` (null: not labelled).
    The tree has up to ``depth`` levels of branches; what is left of longer paths is one branch of the last level.
    Level by level, a branch becomes ``*`` if it has under ``rare`` pages, or if its pages differ from those
    of all its siblings by at most ``alike``. Where any page is labelled, that takes at least ``rare`` labels
    in the branch and as many in its siblings. Returns ``key`` (host and shape), ``template``, and the counts ``n``, ``labelled`` and ``bad``.
    """
    sums = lambda: (F.sum("n").alias("n"), F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    one = pages.select("host", "shape", F.lit(1).alias("n"), F.col("bad").isNotNull().cast("int").alias("labelled"), F.coalesce(F.col("bad").cast("int"), F.lit(0)).alias("bad"))
    tree = saved(one.groupBy("host", "shape").agg(*sums()).withColumn("at", F.col("host")))
    deepest = tree.agg(F.coalesce(F.max(F.size("shape")), F.lit(0))).first()[0]
    levels = max(1, min(depth, deepest))
    for level in range(levels):
        last = level == levels - 1
        below = F.lit("") if last else F.coalesce(F.get("shape", F.lit(level + 1)), F.lit(""))
        kinds = [below == "", below.startswith("<number>"), below.startswith("<")]
        # What follows the branch: nothing, a number, another wildcard, or a word.
        kind = [F.sum(F.when(k & ~before, F.col("n")).otherwise(0)).alias(f"k{i}") for i, (k, before) in enumerate(zip(kinds, (F.lit(False), kinds[0], kinds[0] | kinds[1])))]
        rest = F.array_join(F.slice("shape", level + 1, F.greatest(F.size("shape"), F.lit(1))), "/")
        branch = rest if last else F.coalesce(F.get("shape", F.lit(level)), F.lit(""))
        tree = tree.withColumn("branch", branch).withColumn("node", F.concat_ws("/", "at", "branch"))
        branches = tree.groupBy("node", "at", "branch").agg(*sums(), *kind, F.count("*").alias("rows"))
        branches = saved(branches)
        parents = saved(branches.groupBy("at").agg(
            F.count("*").alias("children"), *(F.sum(c).alias(f"all_{c}") for c in ("n", "labelled", "bad", "k0", "k1", "k2"))
        ))
        share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
        apart = sum((F.abs(share(f"k{i}", "n") - share(f"all_k{i}", "all_n")) for i in range(3)), F.lit(0.0)) / 2
        others = F.col("all_labelled") - F.col("labelled")
        worse = F.abs(share("bad", "labelled") - F.coalesce(F.try_divide(F.col("all_bad") - F.col("bad"), others), F.lit(0.0)))
        known = F.least(F.col("labelled"), others) >= rare
        merged = (F.col("n") < rare) | ((apart <= alike) & ((F.col("all_labelled") == 0) | (known & (worse <= alike))))
        named = F.when(F.col("branch") == "", "").otherwise(F.when(merged, "*").otherwise(F.col("branch")))
        names = saved(lookup(branches, parents, "at", "children", "node").select("node", "rows", named.alias("name")))
        tree = lookup(tree, names, "node", "rows", "shape").withColumn("at", F.concat_ws("/", "at", "name"))
        tree = saved(tree.drop("branch", "node", "name"))
    return tree.select(F.concat_ws("/", "host", F.array_join("shape", "/")).alias("key"), F.col("at").alias("template"), "n", "labelled", "bad")


def judge(
    pages: DataFrame, rules: dict[str, str], labels: DataFrame | None = None, *, id_col: str = "page_id", url_col: str = "url", weight: float = 10.0, reject: float = 0.8
) -> DataFrame:
    """``allow`` or ``block`` for every address.

    ``rules`` maps rules to their verdicts. Templates learn from the pages that rules decide, and from ``labels``, addresses that are known
    to be good or bad (``url`` and a boolean ``bad``, null: unknown), on the same hosts or not. An address that no rule fits gets ``block`` if its
    template has labels, and (bad + weight * overall share) / (labelled + weight) is at least ``reject``. The overall share is that of
    known bad addresses among all, so a list of rules that only block doesn't speak against other pages.
    Returns ``id``, ``host``, ``path``, ``rule``, ``verdict`` and ``template`` for every row of ``pages``, repeated ones too. Null addresses
    have an empty host and path; without pages there are no rows.
    """
    def parts(address: Column) -> list[Column]:
        host, path = host_and_path(address)
        return [host.alias("host"), path.alias("path")]

    def with_key(rows: DataFrame) -> DataFrame:
        shape = F.transform(F.array_remove(F.split("path", "/"), ""), _general)
        return rows.withColumn("shape", shape).withColumn("key", F.concat_ws("/", "host", F.array_join("shape", "/")))

    rows = pages.select(F.col(id_col).alias("id"), *parts(F.col(url_col)))
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    rows = with_key(rows.withColumn("ruled", verdict))
    known = rows.select("host", "shape", (F.col("ruled") == "block").alias("bad"))
    if labels is not None:
        known = known.unionByName(with_key(labels.select(*parts(F.col("url")), "bad")).select("host", "shape", "bad"))
    found = templates(known)
    overall = found.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("n")), F.lit(0.0))).first()[0]
    rejected = (F.sum("labelled") > 0) & ((F.sum("bad") + weight * overall) / (F.sum("labelled") + weight) >= reject)
    purity = found.groupBy("template").agg(F.count("*").alias("shapes"), rejected.alias("rejected"))
    judged = saved(lookup(found.select("key", "template", "n"), saved(purity), "template", "shapes", "key"))
    out = lookup(rows, judged, "key", "n", "id")
    return out.select("id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"), "template")
