"""Finds secrets in texts and tells published examples from credentials in use.

Fixed patterns find assignments (``token = "..."``), access keys and long hex
strings. A fourth kind, ``owned``, is any other long run of letters and digits
that looks like a credential. How often a value occurs says little about it,
but who has it does: for every value the distinct repositories and owners are
counted over the whole corpus, and the owners from whom its texts come. Equal
texts are copies of one document and come from one owner. A value is a copied
example if many owners and repositories have it and it comes from more than one
owner; any other value looks live, however often its document was copied.
``owned`` candidates are reported only if they look live and lie outside other
findings.

A span is the whole match, in code points, end exclusive. A null text has no
findings. Rows with equal id and text count as one document and are treated
alike. An empty table gives an empty result. Other columns are ignored. All of
this is DataFrame work.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstack.llm.expressions import hex_digest
from panelstack.llm.store import keep, read_table

#: A copied example has at least so many owners, and as many repositories.
COPIED_OWNERS = 3


class Kind(NamedTuple):
    """A pattern, the group that is the secret value, and the fewest characters of that value."""

    name: str
    pattern: str
    group: int
    shortest: int


BASE_KINDS = (
    Kind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", r"[0-9a-f]+", 0, 24),
)
OWNED = Kind("owned", r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=(?:[A-Za-z+/_-]*[0-9]){4})[A-Za-z0-9+/_-]{24,}", 0, 24)
KINDS = (*BASE_KINDS, OWNED)

#: Finds every text in which a pattern above can match.
ANY = (
    r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=])|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
    r"|[A-Za-z0-9+/_-]{24}"
)


def _matches(text: Column, order: int, kind: Kind) -> Column:
    """One entry per match of a kind: the characters before it since the last match, and what was found."""
    found = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)).alias("value"),
    )
    return F.transform(
        F.filter(found, lambda x: x["match"].isNotNull()),
        lambda x, i: F.struct(
            F.lit(order).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("size"),
            F.length(x["value"]).alias("value_size"), F.sha2(x["value"].cast("binary"), 256).alias("value"),
        ),
    )


def find_candidates(documents: DataFrame) -> DataFrame:
    """``kind`` (its place in ``KINDS``), ``start``, ``end`` and ``value`` (its SHA-256) of every match."""
    key = ["doc_id", "text_id"]
    texts = documents.where(F.col("text").rlike(ANY)).withColumn("text_id", F.xxhash64("text"))
    found = F.explode(F.concat(*[_matches(F.col("text"), order, kind) for order, kind in enumerate(KINDS)]))
    rows = texts.select(*key, "repository", "owner", found.alias("m")).select(*key, "repository", "owner", "m.*")
    rows = rows.dropDuplicates([*key, "kind", "nth", "repository", "owner"])
    upto = Window.partitionBy(*key, "repository", "owner", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("size")).over(upto)
    shortest = F.element_at(F.array(*[F.lit(kind.shortest) for kind in KINDS]), F.col("kind") + 1)
    return rows.withColumn("end", end).where(F.col("value_size") >= shortest).select(
        *key, "repository", "owner", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value"
    )


def count_owners(candidates: DataFrame) -> DataFrame:
    """How many distinct ``repositories`` and ``owners`` have each value, and from how many owners (``origins``) its texts come.

    A text comes from that of its owners who has the value in the most texts.
    """
    # Within a struct, a missing owner or repository counts like any other.
    places = candidates.select("value", "text_id", F.struct("repository").alias("repository"), F.struct("owner").alias("holder"))
    held = places.select("value", "text_id", "holder").distinct()
    sizes = held.groupBy("value", "holder").agg(F.count("*").alias("texts"))
    texts = held.join(sizes, ["value", "holder"]).groupBy("value", "text_id").agg(F.max(F.struct("texts", "holder")).alias("first"))
    origins = texts.select("value", "first.holder").distinct().groupBy("value").agg(F.count("*").alias("origins"))
    owners = sizes.groupBy("value").agg(F.count("*").alias("owners"))
    repositories = places.select("value", "repository").distinct().groupBy("value").agg(F.count("*").alias("repositories"))
    return repositories.join(owners, "value").join(origins, "value")


def find_secrets(documents: DataFrame, copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """Every finding with ``repositories``, ``owners``, ``origins`` and ``live``.

    ``documents`` has ``doc_id``, ``text``, ``repository`` and ``owner``.
    """
    candidates = keep(find_candidates(documents), "candidates")
    found = candidates.join(count_owners(candidates), "value")
    found = found.withColumn("live", (F.least("owners", "repositories") < copied_owners) | (F.col("origins") < 2))
    found = found.dropDuplicates(["doc_id", "text_id", "kind", "start"])
    own_kind = F.col("kind") == len(BASE_KINDS)
    document = Window.partitionBy("doc_id", "text_id")
    before = F.max(F.when(~own_kind, F.col("end"))).over(document.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(~own_kind, F.col("start"))).over(document.orderBy("start").rangeBetween(0, Window.unboundedFollowing))
    apart = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return found.withColumn("apart", apart).where(~own_kind | (F.col("live") & F.col("apart"))).drop("apart")


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def summarise_secrets(documents: DataFrame) -> DataFrame:
    """Per document the number of findings of each kind, their spans, and how many look live."""
    keys = documents.select("doc_id", F.xxhash64("text").alias("text_id"))
    of_kind = [F.count(F.when(F.col("kind") == order, 1)) for order in range(len(KINDS))]
    found = find_secrets(documents).groupBy("doc_id", "text_id").agg(
        *[count.alias(f"n_{kind.name}") for count, kind in zip(of_kind, KINDS)], F.count(F.when(F.col("live"), 1)).alias("n_live"),
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("found"),
    )
    same = keys["doc_id"].eqNullSafe(found["doc_id"]) & (keys["text_id"] == found["text_id"])
    all_spans = F.coalesce("found", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))
    base = F.filter(all_spans, lambda s: s["kind"] < len(BASE_KINDS))
    return keys.join(found, same, "left").select(
        keys["doc_id"], *[F.coalesce(f"n_{kind.name}", F.lit(0)).alias(f"n_{kind.name}") for kind in BASE_KINDS],
        hex_digest(_joined(base)).alias("base_sha256"), _joined(all_spans).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
    )


def run_summarise_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents of the folder; a source is an owner and each of its documents a repository."""
    documents = read_table(spark, folder, "documents")
    return summarise_secrets(
        documents.select("doc_id", "text", F.col("doc_id").alias("repository"), F.col("source").alias("owner"))
    )
