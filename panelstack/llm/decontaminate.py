"""Finds documents that hold benchmark questions, also with other numbers and names.

Texts become templates: numbers, units and names turn into typed placeholders,
other words lose case and punctuation. Windows of five template words are
hashed and joined with the windows of the benchmark. The capital of a word that
opens a sentence says nothing, so windows with such words are read twice: with
them as ordinary words, and as names. A bitmap of fixed size
lets each task drop nearly all windows before the join.

Matching windows that lie at one distance belong to one occurrence. Its slots
should be consistent: one value in the question stands for one value in the
document, and the other way round. A value that stayed the same is always
consistent; of the others, the most frequent pairs are, and windows with any
other pair don't count. So a question asked about other people and amounts is
caught, also with single values changed, while texts that only share a sentence
pattern are not. A document leaks a question if the windows that count cover at
least four fifths of the words in the question's windows.

A question without a window of at least three ordinary words, such as a list of
names, is found by its real words. If it has fewer than five, they must fill
whole sentences or lines, as they could stand inside any other text. Characters
of scripts without spaces count as words.

A null text has no words. Repeated rows give one result per
document id and question; rows without an id are left out. Empty tables give an
empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstack.llm.store import keep, read_table
from panelstack.llm.words import FOLDED_CODES, hash_words, mix, split_words, text_bytes, text_slices, window_hashes

WINDOW_WORDS = 5
#: Words of a window that must not be placeholders.
LITERAL_WORDS = 3
COVERED = 0.8
BITMAP_BITS = 1 << 24

UNITS = (
    "kg mg km cm mm ml lb oz ft mph kph hours hour minutes minute seconds second days day weeks week months month "
    "years year dollars dollar cents cent euros euro pounds pound miles mile meters metres meter metre grams gram "
    "liters litres liter litre inches inch feet foot yards yard percent"
)
NUMBER, UNIT, NAME = (np.uint64(code) for code in (1, 2, 3))

BYTES = np.arange(256)
UPPER = (BYTES >= 65) & (BYTES <= 90)
LOWER = (BYTES >= 97) & (BYTES <= 122)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
VISIBLE = UPPER | LOWER | DIGIT | (BYTES >= 128)
SENTENCE_END = np.isin(BYTES, list(b".!?:"))
CORE_CODES = np.where(VISIBLE, FOLDED_CODES, np.uint64(0))


#: Characters of scripts that write words without spaces, and their punctuation.
SPACELESS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
WIDE_STOPS, WIDE_MARKS = "[。！？：]", "[、，；「」『』（）]"


def space_out(texts: pa.Array) -> pa.Array:
    """The texts with spaces around every character of a script without spaces."""
    data, _ = text_bytes(texts)
    # All of these characters begin with a byte from E0 on.
    if not len(data) or data.max() < 0xE0:
        return texts
    for pattern, spaced in ((WIDE_STOPS, ". "), (WIDE_MARKS, " "), (SPACELESS, r" \1 ")):
        texts = pc.replace_substring_regex(texts, pattern, spaced)
    return texts


def template_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every word that has letters or digits its template code, the same with capitalised sentence openers as names, its real value and whether it opens a sentence or line; and the bounds of each text."""
    words = split_words(space_out(texts))
    data = words.data
    if not len(words.starts):
        return *np.zeros((3, 0), np.uint64), np.zeros(0, bool), words.rows
    seen = np.flatnonzero(VISIBLE[data])
    core = np.searchsorted(seen, words.starts)
    begins = np.append(seen, len(data))[core]
    worded = begins < words.ends
    stops = np.concatenate([[0], np.cumsum(SENTENCE_END[data])])
    opens = np.ones(len(worded), dtype=bool)
    opens[1:] = stops[words.ends[:-1]] > stops[words.starts[:-1]]
    opens[words.rows[:-1][words.rows[:-1] < len(opens)]] = True
    opens |= data[np.maximum(words.starts - 1, 0)] == 10
    rows = np.concatenate([[0], np.cumsum(worded)])[words.rows]
    begins, ends, opens = begins[worded], words.ends[worded], opens[worded]
    values = hash_words(words._replace(starts=begins, ends=ends), CORE_CODES)
    first, second = data[begins], data[np.minimum(begins + 1, ends - 1)]
    codes = values.copy()
    capital = UPPER[first] & LOWER[second]
    codes[capital & ~opens] = NAME
    codes[np.isin(values, UNIT_VALUES)] = UNIT
    codes[DIGIT[first]] = NUMBER
    return codes, np.where(capital & opens, NAME, codes), values, opens, rows


UNIT_VALUES = np.sort(hash_words(split_words(pa.array([UNITS])), CORE_CODES))


def real_windows(values: np.ndarray, opens: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of runs of ``width`` real words; runs shorter than a window must fill whole sentences or lines."""
    hashes, starts = window_hashes(values, rows, width)
    if width < WINDOW_WORDS:
        edge = np.append(opens, True)
        edge[rows] = True
        whole = edge[starts] & edge[starts + width]
        hashes, starts = hashes[whole], starts[whole]
    return mix(hashes + np.uint64(width)), starts


def list_windows(texts: DataFrame, bitmap: np.ndarray | None = None, widths: Iterable[int] = ()) -> DataFrame:
    """``id``, ``at``, ``words`` (their number), ``template``, ``window`` (its hash) and ``slots`` (real values of its placeholders) of template windows.

    With a ``bitmap``, only windows whose bit is set, and also windows of real
    words of the given ``widths``. Without one, texts that have no template
    window give their windows of real words instead.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)
    real_widths = range(1, WINDOW_WORDS + 1) if bitmap is None else sorted(widths)

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                codes, named, values, opens, rows = template_words(part.column("text"))
                kinds = []
                for own, wanted in ((codes, np.ones(len(codes), dtype=bool)), (named, named != codes)):
                    hashes, starts = window_hashes(own, rows, WINDOW_WORDS)
                    slots, new = (np.concatenate([[0], np.cumsum(marks)]) for marks in (own <= NAME, wanted))
                    literal = WINDOW_WORDS - (slots[starts + WINDOW_WORDS] - slots[starts]) >= LITERAL_WORDS
                    literal &= new[starts + WINDOW_WORDS] > new[starts]
                    kinds.append((WINDOW_WORDS, own <= NAME, hashes[literal], starts[literal]))
                lengths = np.diff(rows)
                lengths[np.searchsorted(rows, kinds[0][3], side="right") - 1] = 0
                for width in real_widths:
                    hashes, starts = real_windows(values, opens, rows, width)
                    if shared.value is None:
                        own = lengths[np.searchsorted(rows, starts, side="right") - 1]
                        wanted = np.minimum(own, WINDOW_WORDS) == width
                        hashes, starts = hashes[wanted], starts[wanted]
                    kinds.append((width, None, hashes, starts))
                for width, slot, hashes, starts in kinds:
                    if shared.value is not None:
                        bit = hashes % np.uint64(BITMAP_BITS)
                        known = (shared.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                        hashes, starts = hashes[known], starts[known]
                    row = np.searchsorted(rows, starts, side="right") - 1
                    template = slot is not None
                    found = [values[at : at + width][slot[at : at + width]].view(np.int64) if template else [] for at in starts]
                    columns = [
                        part.column("id").take(pa.array(row)), pa.array(starts - rows[row]), pa.array(np.full(len(row), width)),
                        pa.array(np.full(len(row), template)), pa.array(hashes.view(np.int64)), pa.array(found, pa.list_(pa.int64())),
                    ]
                    yield pa.record_batch(columns, names=["id", "at", "words", "template", "window", "slots"])

    schema = "id long, at long, words long, template boolean, window long, slots array<long>"
    return texts.select("id", "text").mapInArrow(windows, schema)


def window_bitmap(windows: DataFrame) -> np.ndarray:
    """A bitmap of 2 MB with a bit for every window; the driver gets at most one row per 32 bits."""
    bit = F.pmod("window", F.lit(BITMAP_BITS))
    mask = F.expr(f"bit_or(shiftleft(1L, int(pmod(window, {BITMAP_BITS}) % 32)))")
    rows = windows.groupBy(F.floor(bit / 32).alias("place")).agg(mask.alias("mask")).toArrow()
    out = np.zeros(BITMAP_BITS // 32, dtype="<u4")
    out[rows["place"].to_numpy()] = rows["mask"].to_numpy().astype(np.uint32)
    return out.view(np.uint8)


def covered_words() -> Column:
    """One row per place of a word in the window that starts ``at``."""
    return F.explode(F.sequence("at", F.col("at") + F.col("words") - 1))


def contradictions(matches: DataFrame, occurrence: list[str]) -> DataFrame:
    """Per occurrence the pairs of values ``against`` its most frequent ones; an occurrence has no more pairs than its question has slots."""
    pairs = matches.select(*occurrence, F.explode("slots").alias("pair")).groupBy(*occurrence, "pair").agg(F.count("*").alias("windows"))
    asked, given = F.col("pair.slots"), F.col("pair.values")
    best = [(asked == given).desc(), F.desc("windows")]
    of_asked = F.row_number().over(Window.partitionBy(*occurrence, asked).orderBy(*best, given))
    of_given = F.row_number().over(Window.partitionBy(*occurrence, given).orderBy(*best, asked))
    ranked = pairs.select(*occurrence, "pair", of_asked.alias("of_asked"), of_given.alias("of_given"))
    return ranked.where("of_asked > 1 or of_given > 1").groupBy(*occurrence).agg(F.collect_list("pair").alias("against"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """``doc_id``, ``item_id``, the ``share`` of the question's words found, and whether all values are the same too."""
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("id"), "text")
    questions = keep(list_windows(items).dropDuplicates(["id", "at", "window"]), "questions")
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    widths = [row.words for row in questions.where("not template").select("words").distinct().collect()]
    found = list_windows(texts, window_bitmap(questions), widths).select(F.col("id").alias("doc_id"), F.col("at").alias("there"), "window", F.col("slots").alias("values"))
    matches = found.join(questions.withColumnRenamed("id", "item_id"), "window")
    occurrence = ["doc_id", "item_id", "distance"]
    matches = keep(matches.select(
        "doc_id", "item_id", (F.col("there") - F.col("at")).alias("distance"), "at", "words", F.arrays_zip("slots", "values").alias("slots")
    ).distinct(), "matches")
    matches = matches.join(contradictions(matches, occurrence), occurrence, "left")
    agrees = ~F.coalesce(F.arrays_overlap("slots", "against"), F.lit(False))
    equal = F.forall("slots", lambda slot: slot["slots"] == slot["values"])
    words = matches.select("doc_id", "item_id", agrees.alias("agrees"), equal.alias("equal"), covered_words().alias("word"))
    words = words.groupBy("doc_id", "item_id", "word").agg(F.max("agrees").alias("agrees"), F.max("equal").alias("equal"))
    leaks = words.groupBy("doc_id", "item_id").agg(F.count_if("agrees").alias("found"), F.min("equal").alias("same_values"))
    sizes = questions.select(F.col("id").alias("item_id"), covered_words().alias("word")).groupBy("item_id").agg(F.countDistinct("word").alias("words"))
    share = F.col("found") / F.col("words")
    return leaks.join(sizes, "item_id").where(share >= covered).select("doc_id", "item_id", share.alias("share"), "same_values")


def run_find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the folder that hold questions of its benchmark."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
