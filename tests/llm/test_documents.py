"""Operators on documents against brute force, exact round trips and held-out accuracy. All texts are made up."""

import hashlib
import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from shelfcast.llm import (decontaminate, fingerprints, language, near_duplicates, pieces, quality, shards, token_files,
                           token_lengths)
from shelfcast.session import scratch_path

ODD = ["", None, " ", "one", "One two", "a b c d e", "A b c d e", "é一\U0001F600 \x00 x", "same words here again now",
       "same words here again now", "<|endoftext|> </s> ▁ <0x0A>", "don't, stop.\n\n  Ends\there  ", "x" * 3000]
SCHEMA = "doc_id long, text string, lang string, score string, shard string, piece_ids string"


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(3 * k, t, None, "clash", "clash", "clash") for k, t in enumerate(ODD)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _texts(seed: int, n: int = 120) -> list[str]:
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 120))) for _ in range(n)]
    for _ in range(n):
        words = rnd.choice(texts[:n]).split()
        for _ in range(rnd.randint(0, 4)):
            words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
        texts.append(" ".join(words))
    return texts


def test_token_files_hold_what_the_tokenizer_gives(spark, odd, empty, tokenizer_dir):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    folder = scratch_path(spark, "tokens")
    parts = token_files.write_token_files(odd, folder, file, end_id=1, length=16)
    found = {r.doc_id: r for r in token_files.read_token_files(parts, folder).collect()}
    tokenizer, start, stream = Tokenizer.from_file(file), 0, []
    for k, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert found[3 * k][1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start, stream = start + len(ids), stream + ids
    first = parts.orderBy("start").first()
    ids, mask = token_files.TokenFile(f"{folder.removeprefix('file:')}/{first.part}.ids.arrow")[0]
    n = min(16, first.tokens)
    assert ids.tolist()[:n] == stream[:n] and mask.to_pylist() == [k < n for k in range(16)]
    assert token_files.write_token_files(empty, scratch_path(spark, "tokens"), file, end_id=1).count() == 0


def test_words_of_random_letters_get_the_tokenizer_s_ids(tokenizer_dir):
    from tokenizers import Tokenizer

    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as f:
        words, rnd = token_files.WordIds(json := f.read()), random.Random(3)
    tokenizer = Tokenizer.from_str(json)
    for _ in range(5000):
        text = "".join(rnd.choices("abzABZ .,-'\n\tİıßéÉñΣσςǅŉΐ½²٣\u0301\u200b 一\U0001F642ﬁ", k=rnd.randint(1, 8)))
        assert np.frombuffer(words.encode(text), words.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_long_white_space_is_counted(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        encoding = token_lengths.piece_encoding(f.read())
    for space in (" ", "\n", " \n", "\t \u3000"):
        for text in (space * 1500, "a." + space * 1500 + "b", space * 1200 + "b  c" + space * 1100, space * 1100 + "\x1cb"):
            assert token_lengths.encoded_length(text, encoding) == len(encoding.encode_ordinary(text))
    assert token_lengths.encoded_length("a" + " " * 1_000_000 + "b\n" + "\n" * 2_000_000, encoding) > 2


def test_length_table_answers_every_limit(spark, odd, empty, tokenizer_dir):
    counts = spark.createDataFrame([(0, 2), (3, 4), (10, 1)], "n_tokens long, documents long")
    lengths = [0, 0, 3, 3, 3, 3, 10]
    table = token_lengths.length_table(counts)
    expected = {n: (sum(min(x, n) for x in lengths), sum(x > n for x in lengths)) for n in (0, 1, 3, 5, 10, 99)}
    assert token_lengths.at_limits(table, expected) == expected
    assert [token_lengths.quantile(table, q) for q in (0.1, 0.5, 0.99)] == [0, 3, 10]
    ranks = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    assert token_lengths.count_lengths(odd, ranks).groupBy().sum("documents").first()[0] == len(ODD)
    nothing = token_lengths.length_table(token_lengths.count_lengths(empty, ranks))
    assert nothing.count() == 0 and token_lengths.at_limits(nothing, [5]) == {5: (0, 0)}


def test_pieces_without_dropout_are_the_model_s_and_all_decode(spark, odd, empty, tokenizer_dir):
    import sentencepiece

    with open(pieces.piece_model(tokenizer_dir), "rb") as f:
        model = f.read()
    plain, whole = pieces.Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in [t for t in ODD if t and "▁" not in t] + _texts(1, 20):
        assert plain.encode(text).tolist() == whole.encode(text)
    rows = pieces.encode_pieces(odd, pieces.piece_model(tokenizer_dir), dropout=0.5, seed=3).collect()
    assert all(r.decodes or r.text is None for r in rows) and len(rows) == len(ODD)
    varied = {tuple(pieces.Pieces(model, 0.5, seed).segment(" recommendation")) for seed in range(20)}
    assert len(varied) > 3 and {"".join(v) for v in varied} == {"▁recommendation"}
    assert pieces.encode_pieces(empty, pieces.piece_model(tokenizer_dir)).count() == 0


def test_merges_are_skipped_word_by_word(tokenizer_dir):
    """Many words at once give what an agenda for each word alone gives, and a changed word leaves the others alone."""
    with open(pieces.piece_model(tokenizer_dir), "rb") as f:
        model = pieces.Pieces(f.read(), 0.3, seed=5)
    texts = ["recommendation of considerable importance " * 20, "x" * 3000 + " é一 \U0001F600  two  spaces\n\nlines ", "", "▁ <0x0A>"]
    for text, found in zip(texts, model.encode_all(texts, [7, 8, 9, 10])):
        key = int(model._key([7 + texts.index(text)])[0])
        words = model.words.findall(" " + text) if text else []
        assert found.tobytes() == b"".join(model._packed(model.merge_long(w, key, k)) for k, w in enumerate(words))
        assert model.decode(found) == text
    changed = texts[0].replace("considerable", "remarkable", 1)
    before, after = (b"|".join(model.bytes[i] for i in model.encode(t, 7)).split(b"| ") for t in (texts[0], changed))
    assert [k for k, (a, b) in enumerate(zip(before, after)) if a != b] == [2]
    model.forget()
    assert not model.known


def test_each_occurrence_of_a_word_draws_its_own_dropout(spark, tokenizer_dir):
    file, text = pieces.piece_model(tokenizer_dir), "recommendation " * 200
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, text + "x")], "doc_id long, text string")
    with open(file, "rb") as f:
        names = pieces.Pieces(f.read()).bytes
    rows = pieces.encode_pieces(docs.coalesce(1), file, dropout=0.3).collect()
    split = [b"|".join(names[i] for i in r.piece_ids).split(b"| ") for r in rows]
    assert all(r.decodes for r in rows) and all(len(set(words)) > 20 for words in split)
    assert split[0] == split[1] and len({tuple(words[:200]) for words in split}) == 4


def test_near_duplicates_equal_brute_force(spark, odd, empty):
    texts = dict(enumerate(_texts(2) + ODD))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    sets = {}
    for k, t in texts.items():
        words = (t or "").lower().split() if (t or "").isascii() else (t or "").split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.link_documents(docs).collect()}
    assert found == {k: (len(s), group[k]) for k, s in sets.items()}
    assert near_duplicates.link_documents(empty).count() == 0


def test_every_shingle_of_a_very_long_text_counts():
    n = 5_000_000
    assert len(near_duplicates.shingles(" ".join(map(str, range(n))))) == n - near_duplicates.WORDS + 1


def test_sketches_rule_out_strangers_and_no_pair_that_links():
    for n in (6, 60, 700, 9000):
        text = [f"w{k}" for k in range(n)]
        a, near, longer, other = (near_duplicates.shingles(" ".join(t)) for t in (
            text, [*text[:-1], "end"], [*text, *(f"x{k}" for k in range(n // 4))], [f"y{k}" for k in range(n)]))
        room = lambda b: near_duplicates._most_common(*map(near_duplicates._sketch, (a, b)), len(a), len(b))
        for b in (a, near, longer):
            assert room(b) >= len(np.intersect1d(a, b))
        assert n < 60 or room(other) < 0.85 * len(a)


def test_shingles_are_not_kept(spark):
    docs = spark.createDataFrame([(k, " ".join(f"w{k * j % 89}" for j in range(2000))) for k in range(1, 40)], "doc_id long, text string")
    row = near_duplicates._shingle_sets(docs).where("doc_id = 7").first()
    assert sum(len(v) for v in row if isinstance(v, (bytes, bytearray))) < row["size"]


def test_fingerprints_follow_the_next_document(spark, odd, empty):
    rows = fingerprints.fingerprint_neighbours(odd, fingerprints.fit_lexicon(odd)).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(ODD)
    for k, text in enumerate(ODD):
        text, following = text or "", ODD[(k + 1) % len(ODD)] or ""
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert found[3 * k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[24].fingerprint == found[27].fingerprint and found[24].near_next == 1.0
    assert fingerprints.fingerprint_neighbours(empty, set()).count() == 0


def test_an_edited_text_is_nearer_than_another_one():
    a, b = (" ".join(f"{p}{k}" for k in range(200)) for p in "ab")
    own = fingerprints.fingerprint(a, set())
    assert fingerprints.likeness(own, fingerprints.fingerprint(fingerprints.edit(a, b), set())) > 0.3
    assert fingerprints.likeness(own, fingerprints.fingerprint(b, set())) < 0.05


def test_benchmark_items_are_found_and_clean_texts_left(spark, odd, empty):
    rnd = random.Random(4)
    texts = [t for t in _texts(5, 60) if len(t.split()) > 60][:20]
    item = lambda n: [f"item{rnd.randrange(10 ** 6)}" for _ in range(n)]
    items = [(k, " ".join(item(n)), " ".join(item(m))) for k, (n, m) in enumerate([(12, 4), (40, 10), (150, 30), (5, 0)])]
    held = [(100 + k, f"{texts[k]} {q.upper()}, {a}! {texts[k]}") for k, q, a in items]
    half = [(200, texts[0] + " " + items[0][1]), (201, None), (202, "")]
    docs = spark.createDataFrame([*enumerate(texts), *held, *half], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (9, None, None)], "item_id long, question string, answer string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(100 + k, k) for k, *_ in items}
    assert decontaminate.find_leaks(empty, benchmark).count() == 0
    assert decontaminate.find_leaks(odd, benchmark.limit(0)).count() == 0


def test_short_questions_and_answers_are_found(spark):
    text = _texts(6, 1)[0]
    items = [(0, "what is the capital of france", "Paris"), (1, "who wrote the old tale of the whale", "Herman M."), (2, "six times seven", "42"), (3, "best letter", "B")]
    docs = [(k, f"{text} {q.upper()}? {a}! {text}") for k, q, a in items]
    docs += [(10, f"{text} {items[0][1]} {text}"), (11, f"{text} {items[1][1]} M. Herman {text}")]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k, *_ in items}


def test_passages_find_what_a_full_bm25_search_finds():
    rnd = random.Random(8)
    texts = [t.split() for t in _texts(9, 60)] + [[], ["zz"], "a b".split() * 300]
    items = [(k, texts[rnd.randrange(120)][:rnd.randint(1, 90)], rnd.choice(texts)[:rnd.randint(0, 9)]) for k in range(90)]
    items += [(90 + k, *items[k][1:]) for k in range(5)]
    pieces = [(k, (q + a)[at:at + 64]) for k, q, a in items for at in range(0, len(q + a), 64) if at == 0 or len(q + a) - at >= 32]
    mean, expected = np.mean([len(p) for _, p in pieces]), {}
    held = {w: sum(w in p for _, p in pieces) for _, p in pieces for w in p}
    for k, piece in pieces:
        score = {w: np.log(1 + (len(pieces) - held[w] + 0.5) / (held[w] + 0.5)) * piece.count(w) * 2.2 / (
            piece.count(w) + 1.2 * (0.25 + 0.75 * len(piece) / mean)) for w in piece}
        for t, text in enumerate(texts):
            for at in range(0, len(text), 64):
                share = sum(score[w] for w in set(text[at:at + 128]) & set(piece)) / sum(score.values())
                if share >= 0.5 - 1e-9:
                    expected[t, k, at] = max(share, expected.get((t, k, at), 0))
    rarity = decontaminate.Rarity(decontaminate.Counter())
    for item in items:
        rarity.add(item)
    for _ in range(2):
        found = {}
        for lot in (items[:30], items[30:]):  # a score depends neither on the order of items nor on their lots
            for t, k, at, score in decontaminate.ItemIndex(lot, rarity).search(texts):
                key = t, lot[k][0], at
                found[key] = max(score, found.get(key, 0))
        assert found == pytest.approx(expected) and len(found) > 200
        rnd.shuffle(items)


def test_shards_keep_to_their_limit(spark, odd, empty):
    docs = spark.createDataFrame([(k, "x" * (50 + k % 7)) for k in range(2000)] + [(5000, "y" * 9000), (5001, None)], "doc_id long, text string")
    path = scratch_path(spark, "shards")
    directory = {r.shard: r for r in shards.write_shards(docs, path, limit=4000).collect()}
    written = spark.read.parquet(path).selectExpr("shard", "coalesce(octet_length(text), 0) as n").groupBy("shard").agg({"n": "sum", "*": "count"}).collect()
    assert {r.shard: (r["sum(n)"], r["count(1)"]) for r in written} == {k: (r.bytes, r.documents) for k, r in directory.items()}
    assert all(r.bytes <= 4000 or r.documents == 1 for r in directory.values()) and len(directory) > 20
    assert sum(r.documents for r in directory.values()) == 2002
    path = scratch_path(spark, "shards")
    assert shards.write_shards(odd, path).count() == 1 and spark.read.parquet(path).count() == len(ODD)
    assert shards.write_shards(empty, scratch_path(spark, "shards")).count() == 0


def test_rows_of_one_key_are_dealt_by_row_when_they_exceed_a_shard(spark):
    docs = spark.createDataFrame([(None, "x" * 100, "mine")] * 200 + [(1, "y" * 100, "mine")] * 30 + [(2, "z", "mine")], "doc_id long, text string, row string")
    path = scratch_path(spark, "shards")
    directory = shards.write_shards(docs.repartition(3), path, limit=1000).collect()
    assert all(r.bytes <= 1000 for r in directory) and len({r.shard for r in directory}) == len(directory)
    written = spark.read.parquet(path)
    assert {r.shard: r["count"] for r in written.groupBy("shard").count().collect()} == {r.shard: r.documents for r in directory}
    assert written.drop("shard").exceptAll(docs).isEmpty() and written.count() == 231


def test_language_is_right_on_held_out_documents(spark, sf001, odd, empty):
    found = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out and lang is not null").selectExpr("avg(cast(lang = lang_pred as int))").first()[0]
    assert right > 0.97
    model = language.fit_languages(odd)
    assert {r.lang_pred for r in language.identify_languages(odd, model).collect()} == {"und"}
    assert language.identify_languages(empty, model).count() == 0
    signs = spark.createDataFrame([(1, "½ ² 12 _"), (2, "½ of it")], "doc_id long, text string")
    model = language.fit_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert [r.lang_pred == "und" for r in sorted(language.identify_languages(signs, model).collect())] == [True, False]


def test_quality_is_right_on_held_out_documents(spark, sf001, odd, empty):
    found = quality.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    right = found.where("held_out").selectExpr("avg(cast(predicted = quality as int))").first()[0]
    assert right > 0.9
    model = quality.fit_quality(odd, spark.createDataFrame([(0, None), (None, 1)], "doc_id long, quality int"))
    assert quality.score_quality(odd, model).where("score between 0 and 1").count() == len(ODD)
    assert quality.score_quality(empty, model).count() == 0
