"""URL filters: given rules first, then path templates learned from labelled pages.

The paths of a host form a tree. Segments that vary, such as numbers, become wildcards, and a branch
whose labelled pages look like those of its parent is merged into a wildcard as well. What is left
are the templates of the host; one whose labelled pages are mostly unwanted is rejected."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.llm.common import write_scratch
from flowguard.sources.tables import load_table

#: (rule, verdict): a host with all its subdomains, and the start of the path. The longest fits.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Segments that are replaced before templates are counted, as (pattern, wildcard).
VARIABLE = ((r"^\d+", "{n}"), (r"^[0-9a-fA-F-]{16,}", "{id}"))

#: Words that name what a host or a part of it offers: gambling, drugs, pornography, advertising, spam.
UNWANTED_WORDS = ("casino", "casinos", "poker", "roulette", "jackpot", "bets", "betting", "pills", "viagra", "cialis", "adult", "porn", "porno", "xxx",
                  "escort", "escorts", "ads", "adserver", "adservice", "banners", "popunder", "spam", "warez")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null without one."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, said in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def path_shape(path: Column) -> Column:
    """The segments of a path, with wildcards for variable ones. A file ending stays."""
    def general(segment):
        for pattern, wildcard in VARIABLE:
            segment = F.regexp_replace(segment, pattern, wildcard)
        return segment

    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), general)


def learn_templates(shapes: DataFrame, alike: float = 1.96, prior: float = 5.0) -> DataFrame:
    """A template and its smoothed share of unwanted pages for every row of ``shapes``.

    ``shapes`` has one row per ``host`` and ``shape`` with the numbers of ``labelled`` and
    ``unwanted`` pages. A branch of the tree is merged with its siblings if its share of unwanted
    pages lies within ``alike`` standard errors of its parent's. Each host's share counts as much as
    ``prior`` labelled pages, and so does the share of all hosts for a host."""
    shapes = shapes.withColumn("print", F.xxhash64("host", "shape"))
    # A node is named by a hash of its segments and their places, so that a path costs as much as it is long.
    segments = shapes.select("host", "print", "labelled", "unwanted", F.posexplode("shape").alias("level", "segment"))
    above = Window.partitionBy("host", "print").orderBy("level")
    nodes = segments.withColumn("node", F.bit_xor(F.xxhash64("level", "segment")).over(above)).withColumn(
        "parent", F.coalesce(F.lag("node").over(above), F.lit(0)))
    own = nodes.groupBy("host", "level", "parent", "node").agg(F.sum("labelled").alias("n"), F.sum("unwanted").alias("bad"))
    siblings = own.groupBy("host", "level", "parent").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    share = (F.col("all_bad") + 1) / (F.col("all_n") + 2)
    error = F.sqrt(share * (1 - share) / F.greatest("n", F.lit(1)))
    merged = own.join(siblings, ["host", "level", "parent"]).select(
        "host", "level", "node", ((F.col("n") == 0) | (F.abs(F.col("bad") / F.greatest("n", F.lit(1)) - share) <= alike * error)).alias("merged"))
    part = F.struct("level", F.when(F.col("merged"), "*").otherwise(F.col("segment")).alias("segment"))
    named = nodes.join(merged, ["host", "level", "node"]).groupBy("print").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    template = F.concat(F.lit("/"), F.array_join(F.coalesce(F.col("parts.segment"), F.array().cast("array<string>")), "/"))
    rows = shapes.join(named, "print", "left").select("host", "shape", template.alias("template"), "labelled", "unwanted")
    everywhere = rows.agg(((F.coalesce(F.sum("unwanted"), F.lit(0)) + 1) / (F.coalesce(F.sum("labelled"), F.lit(0)) + 2)).alias("base"))
    hosts = rows.groupBy("host").agg(F.sum("labelled").alias("host_n"), F.sum("unwanted").alias("host_bad"))
    purity = rows.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("unwanted").alias("bad")).join(hosts, "host").join(F.broadcast(everywhere))
    host_share = (F.col("host_bad") + prior * F.col("base")) / (F.col("host_n") + prior)
    purity = purity.select("host", "template", ((F.col("bad") + prior * host_share) / (F.col("n") + prior)).alias("unwanted_share"))
    return rows.select("host", "shape", "template").join(purity, ["host", "template"])


def judge_urls(pages: DataFrame, labels: DataFrame, rules=RULES, most_unwanted: float = 0.5, prior: float = 5.0) -> DataFrame:
    """Verdict (``allow`` or ``block``) for every row of ``pages`` (``page_id``, ``url``).

    ``labels`` (``page_id``, ``unwanted`` 0 or 1) marks some pages. Pages without a fitting rule are
    blocked if over ``most_unwanted`` of their template's labelled pages are unwanted, after
    smoothing with ``prior``. Null URLs and those without ``://`` have an empty host and path and are judged alike.
    Repeated rows are each judged."""
    host, path = split_url(F.col("url"))
    known = labels.select(F.col("page_id").alias("_page"), F.col("unwanted").cast("long").alias("unwanted")).dropna().groupBy("_page").agg(F.max("unwanted").alias("unwanted"))
    split = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("shape", path_shape(F.col("path")))
    split = write_scratch(split.join(known, F.col("page_id") == F.col("_page"), "left").drop("_page"), "urls")
    shapes = split.groupBy("host", "shape").agg(F.count("unwanted").alias("labelled"), F.coalesce(F.sum("unwanted"), F.lit(0)).alias("unwanted"))
    templates = write_scratch(learn_templates(write_scratch(shapes, "url-shapes"), prior=prior), "url-templates")
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("unwanted_share") > most_unwanted, "block").otherwise("allow")
    return split.join(templates, ["host", "shape"], "left").select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "template", "unwanted_share")


def unwanted_name(url: Column, words=UNWANTED_WORDS) -> Column:
    """Whether a whole word of the host or path is one of ``words``. Words consist of letters."""
    host, path = split_url(url)
    return F.arrays_overlap(F.split(F.lower(F.concat(host, path)), r"[^\p{L}]+"), F.array(*map(F.lit, words)))


def filter_urls(spark: SparkSession, data_dir: str, words=UNWANTED_WORDS) -> DataFrame:
    """Verdict for every page, by its template. The templates are learned from all pages, each labelled
    as unwanted if its URL has one of ``words``."""
    pages = load_table(spark, data_dir, "pages")
    return judge_urls(pages, pages.select("page_id", unwanted_name(F.col("url"), words).cast("int").alias("unwanted")), prior=1.0)
