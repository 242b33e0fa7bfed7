"""Spelling variants against a comparison of all pairs of words. All words are made up."""

import random
from collections import Counter

from pyspark.sql import functions as F

from shelfcast.llm import spellings


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def _expected(count: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in count if _one_edit(w, v)] for w in count}
    best = {w: min(v, key=lambda x: (-count[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in best.items() if count[f] >= spellings.DOMINANCE * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}


def _edited(rnd: random.Random, word: str) -> str:
    at, letter = rnd.randrange(len(word) + 1), rnd.choice("abcé")
    return rnd.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:]])


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(8)
    words = {"".join(rnd.choices("abcé", k=rnd.randint(7, 12))) for _ in range(120)}
    for _ in range(3):
        words |= {_edited(rnd, w) for w in sorted(words)}
    count = {w: rnd.choice([2, 3, 20, 30, 200, 300, 3000]) for w in words if len(w) >= 7}
    found = spellings.group_spellings(spark.createDataFrame(list(count.items()), "word string, n long").repartition(5)).collect()
    expected = _expected(count)
    assert {tuple(r) for r in found} == expected and len(found) == len(count)
    assert any(root not in (word, form) for word, form, root, *_ in expected)  # some forms have forms of their own


def test_a_chain_of_forms_and_a_tie(spark):
    count = {"abcdefgh": 2, "abcdefg": 20, "abcdefgx": 200, "abcdefgxy": 2000, "bbbbbbba": 50, "bbbbbbbb": 5, "bbbbbbbc": 50}
    found = {r.word: r for r in spellings.group_spellings(spark.createDataFrame(list(count.items()), "word string, n long")).collect()}
    assert found["abcdefg"].form == "abcdefgx" and found["abcdefg"].root == "abcdefgxy"
    assert found["abcdefgh"].form == "abcdefgx" and found["abcdefgh"].form_n == 200
    assert found["bbbbbbbb"].form == "bbbbbbba" and found["bbbbbbba"].form is None


def test_words_of_odd_texts(spark):
    texts = [None, "", "short", "Straßen STRAßEN", "ÉCOLEÉCOLE ÉCOLEécole", "onéaccent onéaccent", "abcdefg1abcdefg",
             "z" * 3_000_000, "z" * 3_000_000, "longword " * 300_000]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = {r.word: r.n for r in spellings.count_words(docs).collect()}
    # Only A-Z are lowered, so É and é differ; a combining accent ends a run.
    assert found == Counter({"straßen": 2, "abcdefg": 2, "z" * 3_000_000: 2, "longword": 300_000})


def test_no_words(spark):
    assert spellings.spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
    assert spellings.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_a_common_beginning_compares_no_pairs(spark):
    """A hundred thousand words that share their first half meet only where more of them agrees."""
    words = spark.range(100_000).select(F.concat(F.lit("commonbeginning"), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 14)).alias("word"), F.lit(2).alias("n"))
    assert spellings.near_words(words).count() == 0
