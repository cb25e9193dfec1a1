"""Finds personal data in texts by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, card numbers and
international phone numbers; these are always reported. Three more patterns
give candidates that may or may not be personal: spelled-out addresses ("anna at
mail dot com"), other long numbers, and names.

No labelled text is needed. For every match three labelers say personal, not
personal or nothing: one by its format, one by word lists, one by the words
before it. Expectation-maximisation over the counts of all vote patterns in the
corpus estimates how reliable each labeler is and how likely each pattern is to
be personal. With these likelihoods as labels a classifier learns from the
match's shape and its neighbouring words, and decides about the candidates. It
also catches those on which every labeler is silent.

A span is the whole match, in code points, end exclusive. A candidate that
overlaps a match of a fixed pattern isn't reported. A null text has no
findings. Rows with equal id and text are treated alike. An empty table gives an
empty result. Other columns are ignored. All of this is DataFrame work; the
driver sees one row per vote pattern.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstack.llm.expressions import hex_digest
from panelstack.llm.store import keep, read_table

#: How likely to be personal a candidate must be to be reported.
LIKELY = 0.9
FEATURES = 1 << 14
CONTEXT = 40

GIVEN_NAMES = (
    "Alexander|Alice|Amelia|Ana|Andrea|Andreas|Anna|Anne|Antonio|Barbara|Carlos|Carmen|Catherine|Charles|Charlotte|Christian|Claire|"
    "Daniel|David|Elena|Elizabeth|Emily|Emma|Francisco|Frank|George|Hans|Heinz|Helen|Henry|Isabel|Jack|James|Javier|Jean|Jennifer|"
    "Jessica|Johann|John|Joseph|Juan|Julia|Julie|Karl|Klaus|Laura|Linda|Louis|Lucas|Luis|Manuel|Margaret|Maria|Marie|Mark|Martin|"
    "Mary|Michael|Miguel|Monika|Nathalie|Nicolas|Oliver|Patricia|Patrick|Paul|Pedro|Peter|Philippe|Pierre|Richard|Robert|Sabine|"
    "Sarah|Sofia|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Dear|Herr|Herrn|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Don|Doña"


class Kind(NamedTuple):
    """A pattern, and what speaks for and against a match being personal: its format, then word lists."""

    name: str
    pattern: str
    likely_format: str
    unlikely_format: str
    listed: str
    unlisted: str


# The look-behinds keep long runs linear and change no match. ``\G`` is the end of the last match.
BASE_KINDS = (
    Kind(
        "email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        r"^[A-Za-z]+[._-]?[A-Za-z0-9]+@.*\.[A-Za-z]{2,}$", r"\.(?:png|jpe?g|gif|js|css)$|^[^A-Za-z]+@",
        r"(?i)@(?:gmail|yahoo|hotmail|outlook|gmx|web|icloud|orange|free|aol)\.", r"(?i)^(?:info|support|sales|admin|webmaster|no-?reply|contact|office|press)@",
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"^[1-9][0-9]{0,2}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$", r"^0|\.0[0-9]", r"$^", r"^(?:10|127|192\.168|169\.254|255)\.|^[0-9]\.[0-9]\.[0-9]\.[0-9]$",
    ),
    Kind(
        "card", r"[0-9](?:[\x20-]?[0-9])++",
        r"^[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$", r"^(?:[0-9][\x20-])+[0-9]$|^0", r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))", r"^4111|^4242|^97[89]|^([0-9])\1{7}",
    ),
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]",
        r"^\+[1-9][0-9]{0,2}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]", r"\.[0-9]+\.|\x20{2}", r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])", r"^\+1[\x20.(-]*(?:800|888|877|900)",
    ),
)
CANDIDATE_KINDS = (
    Kind(
        "address", r"(?i)(?<![a-z0-9._-])[a-z][a-z0-9._-]{1,40}\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?[a-z0-9-]{2,40}\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?[a-z]{2,6}\b",
        r"[(\[]", r"(?i)^(?:look|arrive|be|was|is|are)\b", r"(?i)\b(?:gmail|yahoo|hotmail|outlook|gmx|web|icloud)\b", r"(?i)^(?:info|support|sales|admin|webmaster|contact|office|press)\b",
    ),
    Kind(
        "number", r"(?<![0-9A-Za-z.,/+$€£%-])\(?[0-9]{2,5}\)?(?:[\x20/-][0-9]{2,8}){1,4}(?![0-9A-Za-z%]|[.,/-][0-9])",
        r"^\(?0?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$|^\(?0[0-9]{2,4}\)?[\x20/-]",
        r"^(?:19|20)[0-9]{2}[\x20/-]|[/-](?:19|20)[0-9]{2}$|^[0-9]{2,3}(?:\x20[0-9]{3})+$|^97[89]", r"$^", r"^\(?(?:0?800|888|877|0?900)\b",
    ),
    Kind(
        "name", rf"(?<![\p{{L}}.-])(?:(?:(?:{TITLES})\.?\x20)+\p{{Lu}}\p{{Ll}}+|(?:{GIVEN_NAMES})(?=\x20\p{{Lu}}\p{{Ll}}))(?:\x20\p{{Lu}}\p{{Ll}}+){{0,2}}",
        r"\p{Lu}\p{Ll}+\x20\p{Lu}\p{Ll}+$", r"^\p{L}+$", rf"\b(?:{GIVEN_NAMES})\b", r"\b(?:Street|Avenue|Road|University|Hospital|Park|School|Company|Sir|Madam)\b",
    ),
)
KINDS = (*BASE_KINDS, *CANDIDATE_KINDS)

#: Words before a match that speak for it, and against it.
PERSONAL_CONTEXT = (
    r"(?i)\b(?:phone|tel|telephone|mobile|cell|call|fax|e-?mail|mail|write|contact|reach|card|visa|mastercard|account|ssn|passport|"
    r"name|named|born|signed|from|regards|login|client|user|telefon|handy|anruf|konto|geboren|téléphone|portable|carte|compte|né|"
    r"teléfono|móvil|correo|tarjeta|cuenta|nacido)\b[^\n]{0,12}$"
)
PUBLIC_CONTEXT = (
    r"(?i)\b(?:isbn|issn|version|release|page|pages|chapter|figure|table|section|order|item|model|part|total|price|cost|usd|eur|hotline|"
    r"example|seite|kapitel|preis|beispiel|prix|exemple|página|precio|ejemplo|saint|st)\b[^\n]{0,12}$|[$€£=]\x20?$"
)

#: Finds every text in which a pattern above can match.
ANY = (
    r"@|[0-9]\.[0-9]++\.[0-9]++\.[0-9]|[0-9](?:[^0-9A-Za-z]{0,3}[0-9]){3}|(?i:[(\[]at[)\]]|\x20dot\x20)"
    rf"|(?<!\p{{L}})(?:{TITLES}|{GIVEN_NAMES})\.?\x20\p{{Lu}}\p{{Ll}}"
)


def _matches(order: int, kind: Kind) -> Column:
    """One entry per match of a kind in ``text``: the characters before it since the last match, and its surroundings."""
    gaps = F.split("text", kind.pattern, -1)
    found = F.arrays_zip(
        gaps.alias("gap"), F.slice(gaps, F.lit(2), F.size(gaps)).alias("next"),
        F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0)).alias("match"),
    )
    return F.transform(
        F.filter(found, lambda x: x["match"].isNotNull()),
        lambda x, i: F.struct(
            F.lit(order).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("size"),
            x["match"].alias("match"), F.right(x["gap"], F.lit(CONTEXT)).alias("before"), F.left(x["next"], F.lit(CONTEXT)).alias("after"),
        ),
    )


def _by_kind(values: list[Column | None], otherwise: Column) -> Column:
    """The value of the match's kind, in the order of ``KINDS``."""
    chosen = otherwise
    for order, value in enumerate(values):
        if value is not None:
            chosen = F.when(F.col("kind") == order, value).otherwise(chosen)
    return chosen


def _passes() -> Column:
    """Whether a match is what its fixed pattern looks for; every candidate passes."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    # A part that is too long for a number gives null, and the match fails.
    parts_fit = F.forall(F.split("match", r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))
    checks = {
        "ip": parts_fit, "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits), "phone": F.length(digits).between(9, 15),
    }
    return _by_kind([checks.get(kind.name) for kind in KINDS], F.lit(True))


def _vote(text: str, personal: str, other: str) -> Column:
    """1 if the text speaks for personal data, 0 if it speaks against it, -1 if the labeler is silent."""
    return F.when(F.col(text).rlike(other), 0).when(F.col(text).rlike(personal), 1).otherwise(-1)


def _votes() -> Column:
    by_format = _by_kind([_vote("match", kind.likely_format, kind.unlikely_format) for kind in KINDS], F.lit(-1))
    by_list = _by_kind([_vote("match", kind.listed, kind.unlisted) for kind in KINDS], F.lit(-1))
    return F.concat_ws(" ", "kind", by_format, by_list, _vote("before", PERSONAL_CONTEXT, PUBLIC_CONTEXT))


def _features() -> list[Column]:
    """The shape of a match and the words around it, each with the match's kind, as numbers below ``FEATURES``."""
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace("match", r"\p{Lu}+", "A"), r"\p{Ll}+", "a"), "[0-9]", "9")
    before = F.lower(F.regexp_extract("before", r"(\p{L}+)\P{L}*$", 1))
    after = F.lower(F.regexp_extract("after", r"^\P{L}*(\p{L}+)", 1))
    values = {"shape": shape, "before": before, "after": after}
    return [F.pmod(F.xxhash64("kind", F.lit(name), value), F.lit(FEATURES)).alias(name) for name, value in values.items()]


def find_matches(documents: DataFrame) -> DataFrame:
    """``kind`` (its place in ``KINDS``), ``start``, ``end``, ``votes`` and features of every match that passes its check."""
    key = ["doc_id", "text_id"]
    texts = documents.where(F.col("text").rlike(ANY)).select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    found = F.explode(F.concat(*[_matches(order, kind) for order, kind in enumerate(KINDS)]))
    rows = texts.select(*key, found.alias("m")).select(*key, "m.*").dropDuplicates([*key, "kind", "nth"])
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy(*key, "kind").orderBy("nth"))
    rows = rows.withColumn("end", end).where(_passes())
    return rows.select(*key, "kind", (F.col("end") - F.col("size")).alias("start"), "end", _votes().alias("votes"), *_features())


def estimate_likelihoods(counts: dict[str, int], rounds: int = 500) -> dict[str, float]:
    """How likely matches with each vote pattern are to be personal, from the number of matches with each pattern.

    A pattern is the kind and then one vote per labeler, separated by spaces.
    Each kind has its own share of personal matches; each labeler votes by its
    own rates, whatever the kind. Expectation-maximisation starts from the
    majority of the votes and ends when no likelihood moves by a millionth.
    """
    votes = {pattern: pattern.split(" ") for pattern in counts}
    likely = {pattern: (1 + own[1:].count("1")) / (2 + own[1:].count("1") + own[1:].count("0")) for pattern, own in votes.items()}
    for _ in range(rounds):
        # One occurrence of everything is added, so that no rate is zero.
        weight: dict[tuple, float] = {}
        for pattern, own in votes.items():
            for personal, share in ((True, likely[pattern]), (False, 1 - likely[pattern])):
                for place in enumerate(own):
                    weight[personal, place] = weight.get((personal, place), 1.0) + share * counts[pattern]
                weight[personal] = weight.get(personal, 3.0) + share * counts[pattern]
        before = likely
        likely = {}
        for pattern, own in votes.items():
            odds = math.log(weight[True, (0, own[0])] / weight[False, (0, own[0])])
            for place in list(enumerate(own))[1:]:
                odds += math.log(weight[True, place] / weight[True]) - math.log(weight[False, place] / weight[False])
            likely[pattern] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
        if all(abs(likely[pattern] - before[pattern]) < 1e-6 for pattern in likely):
            break
    return likely


def classify(matches: DataFrame) -> DataFrame:
    """Add ``likelihood``: how likely each match is to be personal, by a naive Bayes classifier over its features.

    It learns from the likelihoods that the votes give. A feature seen rarely
    moves the likelihood little away from that of its kind.
    """
    counts = {row.votes: row["count"] for row in matches.groupBy("votes").count().collect()}
    if not counts:
        return matches.withColumn("likelihood", F.lit(0.0))
    likely = estimate_likelihoods(counts)
    shares = {}
    for order in range(len(KINDS)):
        own = [pattern for pattern in counts if pattern.split(" ")[0] == str(order)]
        shares[order] = (1 + sum(counts[p] * likely[p] for p in own)) / (2 + sum(counts[p] for p in own))
    by_votes = F.create_map(*[F.lit(value) for item in likely.items() for value in item])
    share = F.create_map(*[F.lit(value) for item in shares.items() for value in item])[F.col("kind")]
    known = matches.withColumn("taught", by_votes[F.col("votes")]).withColumn("share", share)
    names = ["shape", "before", "after"]
    seen = known.select("taught", "share", F.explode(F.array(*names)).alias("feature"))
    sums = seen.groupBy("feature").agg(F.sum("taught").alias("yes"), F.sum(1 - F.col("taught")).alias("no"), F.avg("share").alias("share"))
    odds = F.log(F.col("share") / (1 - F.col("share")))
    weight = F.log((F.col("yes") + F.col("share")) / (F.col("no") + 1 - F.col("share"))) - odds
    weights = keep(sums.select("feature", weight.alias("weight")), "weights")
    total = odds
    for name in names:
        # At most FEATURES rows.
        own = F.broadcast(weights.select(F.col("feature").alias(name), F.col("weight").alias(f"{name}_weight")))
        known = known.join(own, name)
        total = total + F.col(f"{name}_weight")
    return known.select(*matches.columns, (1 / (1 + F.exp(-total))).alias("likelihood"))


def find_personal_data(documents: DataFrame, likely: float = LIKELY) -> DataFrame:
    """Every finding: ``doc_id``, ``text_id``, ``kind``, ``start``, ``end`` and ``likelihood``.

    Matches of fixed patterns are all reported, candidates if they are likely
    enough and lie outside those matches.
    """
    found = classify(keep(find_matches(documents), "matches"))
    fixed = F.col("kind") < len(BASE_KINDS)
    in_text = Window.partitionBy("doc_id", "text_id").orderBy("start")
    before = F.max(F.when(fixed, F.col("end"))).over(in_text.rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(fixed, F.col("start"))).over(in_text.rangeBetween(0, Window.unboundedFollowing))
    apart = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    found = found.withColumn("apart", apart).where(fixed | ((F.col("likelihood") >= likely) & F.col("apart")))
    return found.select("doc_id", "text_id", "kind", "start", "end", "likelihood")


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def summarise_personal_data(documents: DataFrame) -> DataFrame:
    """Per document the number of findings of each fixed kind, the spans of all findings, and how many were added to the fixed ones."""
    keys = documents.select("doc_id", F.xxhash64("text").alias("text_id"))
    of_kind = [F.count(F.when(F.col("kind") == order, 1)).alias(f"n_{kind.name}") for order, kind in enumerate(BASE_KINDS)]
    found = find_personal_data(documents).groupBy("doc_id", "text_id").agg(
        *of_kind, F.count(F.when(F.col("kind") >= len(BASE_KINDS), 1)).alias("n_added"),
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("found"),
    )
    same = keys["doc_id"].eqNullSafe(found["doc_id"]) & (keys["text_id"] == found["text_id"])
    spans = F.coalesce("found", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))
    fixed = F.filter(spans, lambda s: s["kind"] < len(BASE_KINDS))
    return keys.join(found, same, "left").select(
        keys["doc_id"], *[F.coalesce(f"n_{kind.name}", F.lit(0)).alias(f"n_{kind.name}") for kind in BASE_KINDS],
        hex_digest(_joined(fixed)).alias("base_sha256"), _joined(spans).alias("spans"), F.coalesce("n_added", F.lit(0)).alias("n_added"),
    )


def run_summarise_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of the folder."""
    return summarise_personal_data(read_table(spark, folder, "documents"))
