"""Token alignment against a direct comparison of all tokens, with the vocabularies' own libraries."""

import collections
import hashlib
import os

import pytest

from panelstack.llm import alignment

# Made up for this test: odd white space, special tokens as text, scripts without spaces, lossy characters.
TEXTS = [
    "The tokens of both vocabularies are aligned, word by word.", "Die Wörter der beiden Vokabulare, größtenteils ähnlich.", "a  b", "a\n b", "  x", "x  ", "x ",
    "\n\n", "é▁x", "<s> </s> <unk>", "<|endoftext|> a", "tab\there", "a \n  b", "\x00a", "小明 有五个苹果", "emoji 😀 x", "", None, " ", "    ", "x\x1c y",
    "i'm don't  's's", "The tokens of both", "antidisestablishmentarianism " * 400,
]


@pytest.fixture(scope="module")
def libraries():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def spans(parts: list[bytes]) -> list[tuple[int, int]]:
    found, end = [], 0
    for part in parts:
        found.append((end, end + len(part)))
        end += len(part)
    return found


def align(text: str | None, libraries) -> tuple | None:
    """All ids, groups and links of one text."""
    if not text:
        return None
    tokenizer, pieces = libraries
    a, b = tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)
    letters = byte_letters()
    bytes_a = [bytes(letters[x] for x in tokenizer.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return None
    spans_a, spans_b = spans(bytes_a), spans(bytes_b)
    groups, start = [], 0
    for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
        own = [",".join(str(i) for i, (s, e) in zip(ids, found) if start <= s and e <= end) for ids, found in ((a, spans_a), (b, spans_b))]
        groups.append("|".join(own))
        start = end
    links = [(i, j) for i, (s, e) in zip(a, spans_a) for j, (t, f) in zip(b, spans_b) if s < f and t < e]
    return len(a), len(b), groups, links


@pytest.mark.parametrize("common_pairs", [alignment.COMMON_PAIRS, 40, 1])
def test_alignment_equals_brute_force(spark, libraries, common_pairs):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "a row without id")]
    aligned = [(i, align(text, libraries)) for i, text in rows]
    held = collections.Counter(pair for _, own in aligned if own for pair in set(own[3]))
    best = collections.defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    want = collections.Counter()
    for i, own in aligned:
        if own is None:
            want[i, 0, 0, 0, 0, 0, 0, ""] += 1
            continue
        n_a, n_b, groups, links = own
        usual = sum(held[pair] == best[pair[0]] for pair in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        want[i, n_a, n_b, len(groups), len(links), usual, sum(held[pair] for pair in links), digest] += 1
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert collections.Counter(map(tuple, alignment.align_documents(documents, common_pairs=common_pairs).collect())) == want


def test_empty_table(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string, row long")).count() == 0
