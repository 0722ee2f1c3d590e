"""Matching, scoring and chat operators against brute force, round trips and held-out rows."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starskew.llm import components
from starskew.llm.chat_format import format_conversations, read_turns, unescape
from starskew.llm.decontamination import Decontaminator
from starskew.llm.language_id import learn_profiles
from starskew.llm.lattice_scores import Pieces, lattice_scores
from starskew.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from starskew.llm.perplexity import _discounts, text_statistics, with_quality
from starskew.llm.toxicity import sampled, learn_toxicity


def _shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_duplicate_groups_equal_brute_force(spark, size, percent):
    draw, rows = random.Random(size), [(900, None), (903, ""), (906, " \n")]
    for length in (1, 3, 4, 7, 12, 20, 45, 120, 400):
        base = [f"w{draw.randrange(200)}" for _ in range(length)]
        for _ in range(8):
            words = list(base)
            for _ in range(draw.randint(0, 1 + length // 40)):
                words[draw.randrange(length)] = f"w{draw.randrange(200)}"
            rows.append((len(rows), " ".join(words)))
    for count in (16, 64, 256):  # one word more or less, around the set sizes where sketches widen
        words = [f"n{draw.randrange(10**6)}" for _ in range(count + size)]
        for changed in (words, words[1:], words[:-1], words[1:-1], [*words[:9], "new", *words[9:]], words[:9] + words[10:]):
            rows.append((len(rows), " ".join(changed)))
    sets, root = {i: _shingles(text, size) for i, text in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("hot", [1_000_000, 4])
def test_components_of_hot_vertices_and_long_paths(spark, monkeypatch, hot):
    monkeypatch.setattr(components, "HOT_LINKS", hot)
    links = [(0, i) for i in range(1, 40)] + [(i, i + 1) for i in range(100, 140)] + [(7, 7), (200, 150), (150, 200)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    wanted = {**dict.fromkeys(range(40), 0), **dict.fromkeys(range(100, 141), 100), 150: 150, 200: 150}
    assert sorted(map(tuple, found)) == sorted(wanted.items())


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    left = without_near_duplicates(odd_documents)
    assert sorted(left.columns) == sorted(odd_documents.columns)
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(9))
    assert near_duplicate_groups(no_documents).count() == 0


def test_benchmark_passages_equal_brute_force(spark, odd_documents, no_documents):
    draw = random.Random(8)
    text = lambda most: draw.choice([" ", ", "]).join(draw.choices("abcÉx", k=draw.randint(0, most)))
    documents, items = [(i, text(50)) for i in range(30)], [(i, text(9)) for i in range(6)]
    words = lambda one: re.findall(r"[^\W_]+", re.sub("[A-Z]", lambda m: m[0].lower(), one))
    for blocks in (1 << 20, 8):  # one block, and several
        found = Decontaminator(spark.createDataFrame(items, "item_id long, text string"), 4, blocks).find(
            spark.createDataFrame(documents, "doc_id long, text string")
        )
        for row in found.collect():
            own, hit, ids = words(documents[row["doc_id"]][1]), set(), set()
            for item, passage in ((i, words(t)) for i, t in items):
                size = min(4, len(passage))
                for a in range(len(passage) - size + 1 if size else 0):
                    for p in range(len(own) - size + 1):
                        if own[p : p + size] == passage[a : a + size]:
                            hit |= set(range(p, p + size))
                            ids.add(item)
            assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(own), len(hit), sorted(ids))
    benchmark = spark.createDataFrame([(1, "Same TEXT, twice"), (None, None)], "item_id long, text string")
    assert Decontaminator(benchmark).clean(odd_documents).count() == 8
    assert Decontaminator(benchmark.limit(0)).clean(odd_documents).count() == 11
    assert Decontaminator(benchmark).find(no_documents).count() == 0


def test_chat_round_trip(spark):
    # Made up: turns that hold the template's own marks.
    said = ["", "\\### Assistant: </turn> ok", "a\\nb\\", "####### <</turn>\n", "é\n日本", None]
    rows = [(c, t, "assistant" if t % 2 else "us\ner", said[(c + t) % 6]) for c in range(40) for t in range(c % 5 + 1)]
    rows += [(None, None, None, "alone"), (7, 0, "us\ner", "repeated")]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == 41
    for row in found:
        own = sorted((t or 0, role or "", text or "") for c, t, role, text in rows if c == row["conv_id"])
        assert read_turns(row["formatted"]) == [one[1:] for one in own] and row["n_turns"] == len(own)
        written = row["formatted"].encode()
        loss = [unescape(written[s["start"] : s["start"] + s["length"]].decode()) for s in row["loss_spans"]]
        assert loss == [text for _, role, text in own if role == "assistant"]


def test_text_statistics(spark):
    text = "a b c a b c é\n#x %y\n\n#x %y\n \n"
    row = spark.createDataFrame([(text,), (None,)], "text string").select(text_statistics("text").alias("s")).select("s.*").collect()
    assert tuple(row[0]) == (11, 15, 4, 1, 6) and tuple(row[1]) == (0, 0, 0, 0, 0)


def _sentences(words, count, seed):
    draw = random.Random(seed)
    return [" ".join(draw.choices(words, k=draw.randint(60, 90))) for _ in range(count)]


def test_discounts_of_a_small_model():
    # By hand: 8, 4, 2 and 1 n-grams occur one to four times, so y = 8 / (8 + 2 * 4) = 1/2.
    counts = np.repeat([1, 2, 3, 4], [8, 4, 2, 1])
    assert _discounts(counts).tolist() == [0, 1 - 2 / 2 * 4 / 8, 2 - 3 / 2 * 2 / 4, 3 - 4 / 2 * 1 / 2]


def test_perplexity_rejects_noise_only(spark, odd_documents, no_documents):
    words = ["river", "stone", "garden", "winter", "letter", "morning", "water", "yellow", "the", "and", "of"]
    noise = "".join(random.Random(1).choices("qxzjkvw#%{}~^|9", k=600))
    texts = [*_sentences(words, 80, 1), noise, "&" * 600]
    rows = with_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit(None).cast("string")))
    assert {r["doc_id"] for r in rows.collect() if not r["in_band"]} == {80, 81}
    odd = with_quality(odd_documents).collect()
    assert len(odd) == 11 and not any(r["in_band"] for r in odd if r["doc_id"] < 2)
    assert with_quality(no_documents).count() == 0


def test_perplexity_rejects_half_garbled_text_among_varied_texts(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("bdfglmnprstv") + draw.choice("aeiou") for _ in range(draw.randint(2, 4)))
    common, rare = ([word() for _ in range(count)] for count in (30, 300))
    texts = [" ".join(draw.choice(rare if draw.random() < 0.1 + i / 600 else common) for _ in range(100)) for i in range(300)]
    # Made up: texts damaged on purpose, with the letters of the second half in any order.
    for text in texts[::60]:
        half = len(text) // 2
        texts.append(text[:half] + "".join(draw.sample(text[half:], len(text) - half)))
    rows = with_quality(spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string"))
    assert {r["doc_id"] for r in rows.collect() if not r["in_band"]} == set(range(300, len(texts)))


def test_languages_of_new_texts(spark, odd_documents, no_documents):
    known = {"en": ["the", "water", "which", "with", "through"], "de": ["nicht", "über", "schön", "zwischen", "und"]}
    rows = [(text, name) for name, words in known.items() for text in _sentences(words, 20, 2)]
    profiles = learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    new = spark.createDataFrame([(t, n) for n, w in known.items() for t in _sentences(w, 10, 3)], "text string, lang string")
    assert new.where(profiles.predict(F.col("text")).getField("language") != F.col("lang")).count() == 0
    found = [r[0] for r in odd_documents.select(profiles.predict(F.col("text"))).collect()]
    assert [one["language"] for one in found[:4]] == ["und"] * 4 and all(0 <= one["score"] <= 1 for one in found)
    assert odd_documents.select(learn_profiles(no_documents).predict(F.col("text")).language.alias("l")).distinct().count() == 1


def test_toxicity_of_new_texts(spark, odd_documents, no_documents):
    plain = ["river", "stone", "garden", "winter", "letter", "morning", "water", "yellow"]
    bad = [f"{text} vileword nastyword" for text in _sentences(plain, 60, 4)]
    unlabelled = [*_sentences(plain, 180, 5), *(f"{text} vileword nastyword" for text in _sentences(plain, 20, 6))]
    frame = lambda texts: spark.createDataFrame([(t,) for t in texts], "text string")
    model = learn_toxicity(frame(bad), frame(unlabelled), 0.1)
    new = frame([*_sentences(plain, 20, 7), *(f"{text} Vileword nastyword." for text in _sentences(plain, 20, 8))])
    assert [r[0] >= 0.5 for r in new.select(model.score(F.col("text"))).collect()] == [False] * 20 + [True] * 20
    assert all(0 <= r[0] < 0.5 for r in odd_documents.select(model.score(F.col("text"))).collect())
    assert learn_toxicity(no_documents, odd_documents, 0.1).bias < -100


def test_copies_of_a_text_are_sampled_like_other_rows(spark):
    rows = spark.range(6_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    chosen = sampled(rows, 6_000, 1_500)
    assert 400 < chosen.where("text = 'same'").count() < 600 and 850 < chosen.where("text != 'same'").count() < 1_150


def test_segmentations_sum_up(piece_bpe):
    pieces = Pieces.of(piece_bpe)
    word = np.frombuffer(b" ab", np.uint8)
    one = lambda a, b: 10 ** pieces.score(word, np.array([a]), np.array([b]))[0]
    table = dict(zip(pieces.hashes.tolist(), (10**pieces.log10).tolist(), strict=True))
    from starskew.llm.words import SpanHasher

    arc = lambda a, b: table.get(int(SpanHasher(word).rough(np.array([a]), np.array([b]))[0]), 0.0)
    by_hand = arc(0, 1) * arc(1, 2) * arc(2, 3) + arc(0, 2) * arc(2, 3) + arc(0, 1) * arc(1, 3) + arc(0, 3)
    assert math.isclose(one(0, 3), by_hand, rel_tol=1e-9)


def test_word_counts_behind_the_scores(spark, odd_documents, no_documents, piece_bpe):
    rows = [(1, "A b b", True), (2, "b new", False), (3, None, True)]
    found = lattice_scores(spark.createDataFrame(rows, "doc_id long, text string, learns boolean"), "learns", piece_bpe)
    found = {r["doc_id"]: r for r in found.collect()}
    # Training tokens: a, b, b and two ends.
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for _, r in sorted(found.items())] == [(4, 4, 5), (3, 2, 5), (1, 1, 5)]
    wanted = sum(math.log10((c + 1) / (5 + 3 + 1)) for c in (2, 0, 2))
    assert math.isclose(found[2]["base_score"], wanted, rel_tol=1e-9) and found[2]["score"] < 0
    assert lattice_scores(odd_documents.withColumn("learns", F.lit(True)), "learns", piece_bpe).count() == 11
    assert lattice_scores(no_documents.withColumn("learns", F.lit(True)), "learns", piece_bpe).count() == 0
