"""Spelling variants against a comparison of all words with all edits."""

import collections
import random
import re

import pytest

from panelstack.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + x + b[1:] for a, b in cuts if b for x in letters} | {a + x + b for a, b in cuts for x in letters}
    return found - {word}


def expected(texts: list[str | None]) -> set[tuple]:
    lower = {i: i + 32 for i in range(65, 91)}
    counts = collections.Counter(run.translate(lower) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    letters = "".join(set("".join(words)))
    near = {word: edits(word, letters) & set(words) for word in words}
    form = {}
    for word, others in near.items():
        first = min(others, key=lambda other: (-words[other], other), default=None)
        if others and words[first] >= 2 * words[word]:
            form[word] = first

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), words.get(form.get(word))) for word, n in words.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(1)
    # Words over few letters, so that many are near each other; É keeps its case.
    words = ["".join(rng.choices("abAéÉ", k=rng.randint(4, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(400)], k=200)) + "\n42x" for _ in range(40)]
    chain = ["sample " * 40, "sampel " * 3, "samples " * 20, "sampless " * 9, "samplesss " * 4, "a" * 3000 + " hello" * 3, None, ""]
    rows = [*enumerate([*texts, *chain]), (0, texts[0]), (None, "sample")]
    found = spelling.group_variants(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == expected([text for _, text in rows])
    assert len(found) == len({r.word for r in found})
    assert {r.word: r.root for r in found}["samplesss"] == "sample"


@pytest.mark.parametrize("seed", range(5))
def test_every_edit_shares_a_signature(seed):
    rng = random.Random(seed)
    for _ in range(100):
        word = "".join(rng.choices("abcdeé", k=rng.randint(1, 12)))
        own = set(spelling.signatures(word))
        assert all(own & set(spelling.signatures(other)) for other in edits(word, "abz") if other)


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "doc_id long, text string, word string")).count() == 0
