"""Find credentials, and tell those in use from copied examples.

Patterns find candidates in each text. Over the whole table, a candidate that
many owners have is an example that was copied around; one that stays with
few owners looks live.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundtrip.llm.tables import filled, stored


@dataclass(frozen=True)
class Pattern:
    """A kind of candidate: a regular expression, the group that holds the
    secret, and its least length. Matches don't overlap; short ones are dropped."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1


PATTERNS = [
    Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    Pattern("hex", r"[0-9a-f]{24,}+", 0, 24),
]
# Long runs of letters and digits, which are secrets only if few owners have them.
BARE = Pattern("owned", r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*[0-9])(?=[0-9_]*[A-Za-z])[A-Za-z0-9_]{20,}+", 0, 20)


def scan_secrets(docs: DataFrame, patterns: list[Pattern] = PATTERNS, bare: Pattern = BARE,
                 max_owners: int = 10, max_repositories: int = 100, repository_col: str = "source",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``found``, ``owned``, ``n_live``, ``n_copied``.

    ``found`` lists the matches of ``patterns``, ``owned`` those of ``bare``
    that weren't copied around and that no match covers. A secret counts as
    copied if more than ``max_owners`` owners have it, or several owners in
    more than ``max_repositories`` repositories together. Both hold
    structs of ``start``, ``rank`` (the pattern's place in the list), ``kind``
    and ``end``, in this order; positions count characters, ends are
    exclusive. ``n_live`` and ``n_copied`` count the secrets in ``found`` and
    ``owned`` that weren't, or were, copied around. A repository's owner is its
    name up to the first slash.

    Null texts are empty; documents without a repository count as one owner.
    Repeated rows each give a row and don't add owners. An empty table gives no
    rows. Work grows with the text and its matches, however many one text has.
    """
    every = [*patterns, bare]
    scanned = stored(
        docs.select(F.col(id_col).alias("doc_id"), filled(repository_col).alias("repository"),
                    filled(text_col).alias("text"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository",
                F.concat(*[_matches(F.col("text"), rank, pattern) for rank, pattern in enumerate(every)]).alias("matches")),
        "secrets")
    placed = _placed(scanned.select("row", "repository", F.explode("matches").alias("match")), every)
    candidates = stored(_uncovered(placed, len(patterns)), "secret-candidates")
    owners = stored(_ownership(candidates).select(F.col("secret").alias("known"), (
        (F.col("owners") > max_owners) | ((F.col("owners") > 1) & (F.col("repositories") > max_repositories))
    ).alias("copied")), "owners")
    is_bare = F.col("span.rank") == len(patterns)
    judged = candidates.join(owners, F.col("secret") == F.col("known")).groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(~is_bare, F.col("span")))).alias("found"),
        F.array_sort(F.collect_list(F.when(is_bare & ~F.col("copied"), F.col("span")))).alias("owned"),
        F.count_if(~F.col("copied")).alias("n_live"), F.count_if(F.col("copied") & ~is_bare).alias("n_copied"))
    return scanned.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", *[F.coalesce(name, F.array()).alias(name) for name in ("found", "owned")],
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_live", "n_copied")])


def _placed(matches: DataFrame, patterns: list[Pattern]) -> DataFrame:
    """Matches with their ``span`` in the text: what lies before them adds up to their place."""
    up_to = Window.partitionBy("row", "match.rank").orderBy("match.number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(up_to).cast("int")
    kind = F.element_at(F.array(*[F.lit(pattern.kind) for pattern in patterns]), F.col("match.rank") + 1)
    return matches.withColumn("end", end).where("match.whole").select("row", "repository", "match.secret", F.struct(
        (F.col("end") - F.col("match.size")).alias("start"), F.col("match.rank").alias("rank"), kind.alias("kind"),
        F.col("end").alias("end")).alias("span"))


def _uncovered(placed: DataFrame, bare: int) -> DataFrame:
    """All matches but those of pattern ``bare`` that overlap one of another pattern."""
    order = Window.partitionBy("row").orderBy("span")
    other = F.when(F.col("span.rank") != bare, F.col("span"))
    before = F.max(other["end"]).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(other["start"]).over(order.rowsBetween(1, Window.unboundedFollowing))
    covered = (F.coalesce(before, F.lit(0)) > F.col("span.start")) | (after < F.col("span.end"))
    return placed.withColumn("covered", F.coalesce(covered, F.lit(False))).where(
        (F.col("span.rank") != bare) | ~F.col("covered")).drop("covered")


def _ownership(candidates: DataFrame) -> DataFrame:
    """How many repositories and owners have each secret."""
    return (
        candidates.select("secret", "repository").distinct()
        .groupBy("secret", F.substring_index("repository", "/", 1).alias("owner"))
        .agg(F.count("*").alias("repositories"))
        .groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))


def _matches(text: Column, rank: int, pattern: Pattern) -> Column:
    """Structs for the matches in ``text``: length, what lies before each, and the secret's hash."""
    between = F.split(text, pattern.regex, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))

    def described(pair: Column, number: Column) -> Column:
        secret = F.regexp_extract(pair["match"], pattern.regex, pattern.group) if pattern.group else pair["match"]
        return F.struct(F.lit(rank).alias("rank"), number.alias("number"), F.length(pair["between"]).alias("gap"),
                        F.length(pair["match"]).alias("size"), F.xxhash64(secret).alias("secret"),
                        (F.length(secret) >= pattern.least).alias("whole"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("between"), matches.alias("match"))
    return F.when(F.rlike(text, F.lit(pattern.regex)), F.transform(pairs, described)).otherwise(F.array())
