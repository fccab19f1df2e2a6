"""Tag-export jobs: tokens of each line and token counts (the word-count job).

A tag line is a record key followed by comma-separated tags. Tokens are the comma
items after the key, trailing empty items dropped, with no trimming or case folding
(see ``kestrel.functions.tag_tokens``). A few tags appear in a fifth of all lines;
counting combines partial counts map-side, so a hot token costs one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import split_items, tag_tokens
from kestrel.operators.relational import count_by
from kestrel.sources import read_table

Tables = str | Mapping[str, str]


def read_tag_lines(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "tag_lines")


def tag_line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: line_id, position (1 for the first token after the key), token."""
    items = lines.select("line_id", split_items("line", ",").alias("_items"))
    exploded = items.select("line_id", F.posexplode("_items").alias("position", "token"))
    return exploded.where(F.col("position") >= 1).select(
        "line_id", F.col("position").cast("int").alias("position"), "token"
    )


def tokens(lines: DataFrame) -> DataFrame:
    """The bare token column of every line, without positions."""
    return lines.select(F.explode(tag_tokens("line")).alias("token"))


def tag_token_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct token text, the empty token included."""
    return count_by(tokens(lines), ["token"], out="n")


def approx_tag_distinct_tokens(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct token texts.

    One pass, no shuffle of tokens: each task keeps a fixed-size sketch and the
    sketches are merged. ``rsd`` is the relative standard deviation of the estimate."""
    return tokens(lines).agg(F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens"))


def tag_associations(lines: DataFrame, percent: float = 1.0) -> DataFrame:
    """Ordered pairs of tags that at least ``percent`` percent of the lines with a tag hold
    together: ``(tag, other, n_both, confidence, lift)``.

    Tags in fewer lines are dropped before any pair is made. At most 100 / ``percent`` times the
    mean number of tags per line remain, so even a line with thousands of tags gives few
    pairs, and lines with the same remaining tags are counted together."""
    tags = F.array_distinct(F.array_remove(tag_tokens("line"), ""))
    tagged = lines.select(tags.alias("tags")).where(F.size("tags") > 0)
    total = tagged.agg(F.count("*")).scalar()
    often = lambda n: 100 * F.col(n) >= percent * total
    counts = count_by(tagged.select(F.explode("tags").alias("tag")), ["tag"]).where(often("n"))
    kept = F.sort_array(F.array_intersect("tags", counts.agg(F.collect_list("tag")).scalar()))
    sets = tagged.select(kept.alias("tags")).where(F.size("tags") > 1).groupBy("tags").agg(F.count("*").alias("n"))
    pairs = sets.select("n", "tags", F.explode("tags").alias("tag")).select("n", "tag", F.explode("tags").alias("other"))
    pairs = pairs.where("tag != other").groupBy("tag", "other").agg(F.sum("n").alias("n_both")).where(often("n_both"))
    pairs = pairs.join(counts.withColumnRenamed("n", "n_tag"), "tag")
    pairs = pairs.join(counts.select(F.col("tag").alias("other"), F.col("n").alias("n_other")), "other")
    both = F.col("n_both").cast("double")
    lift = both * total / (F.col("n_tag").cast("double") * F.col("n_other"))
    return pairs.select("tag", "other", "n_both", (both / F.col("n_tag")).alias("confidence"), lift.alias("lift"))


def tag_associations_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return tag_associations(read_tag_lines(spark, tables))


def tag_line_tokens_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return tag_line_tokens(read_tag_lines(spark, tables))


def tag_token_counts_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return tag_token_counts(read_tag_lines(spark, tables))


def approx_tag_distinct_tokens_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return approx_tag_distinct_tokens(read_tag_lines(spark, tables))


# DuckDB statements over a ``tag_lines`` view, for the tests.

_TAG_ITEMS = r"""
    SELECT line_id,
           CASE WHEN stripped = '' AND line <> '' THEN []::VARCHAR[]
                ELSE string_split(stripped, ',') END AS items
    FROM (SELECT line_id, line, regexp_replace(line, ',+$', '') AS stripped FROM tag_lines)
"""

TAG_LINE_TOKENS_SQL = rf"""
    SELECT line_id, CAST(position AS INTEGER) AS position, token
    FROM (SELECT line_id, unnest(range(len(items))) AS position, unnest(items) AS token FROM ({_TAG_ITEMS}))
    WHERE position >= 1
"""

TAG_TOKEN_COUNTS_SQL = rf"""
    SELECT token, count(*) AS n FROM ({TAG_LINE_TOKENS_SQL}) GROUP BY token
"""

TAG_ASSOCIATIONS_SQL = rf"""
    WITH held AS MATERIALIZED (SELECT DISTINCT line_id, token AS tag FROM ({TAG_LINE_TOKENS_SQL}) WHERE token <> ''),
    n AS (SELECT count(DISTINCT line_id) AS total FROM held),
    counts AS (SELECT tag, count(*) AS n FROM held GROUP BY tag),
    often AS (SELECT h.* FROM held h JOIN counts c USING (tag), n WHERE 100 * c.n >= n.total),
    pairs AS (SELECT a.tag, b.tag AS other, count(*) AS n_both
              FROM often a JOIN often b ON a.line_id = b.line_id AND a.tag <> b.tag GROUP BY ALL)
    SELECT p.tag, p.other, p.n_both, p.n_both / a.n AS confidence, (p.n_both / a.n) / (b.n / n.total) AS lift
    FROM pairs p JOIN counts a ON a.tag = p.tag JOIN counts b ON b.tag = p.other, n WHERE 100 * p.n_both >= n.total
"""

EXACT_TAG_DISTINCT_TOKENS_SQL = rf"""
    SELECT CAST(count(DISTINCT token) AS DOUBLE) AS distinct_tokens FROM ({TAG_LINE_TOKENS_SQL})
"""
