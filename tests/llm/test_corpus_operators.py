"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat, mixing, near_duplicates, neighbours, pieces, quality, rules, sharding, substrings, toxicity
from tessera.llm.bytescan import word_bounds

WORDS = [f"{a}{b}" for a in "ka lo mi nu se ta ro vi".split() for b in "ran del mok sip tur wen".split()]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, word string, score string"


def prose(seed, words):
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice(WORDS, words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: NULLs, empty and long ones, copies, a repeated row, and columns with clashing names."""
    base = prose(1, 120)
    near = base.replace(base.split()[50], "other", 1)
    texts = [base, base, near, None, "", " \n ", "one", "one two", prose(2, 5000), prose(3, 60), "x" * 9000, "▁ a  b <s> \U0001f600"]
    rows = [(i, t, None, [None, "a", "b"][i % 3], None, "s", "w", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, base, None, "a", None, "s", "w", "c")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty):
    rows = near_duplicates.near_duplicate_groups(docs, 2).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 14
    assert groups[0] == groups[1] == groups[2] == 0
    assert all(groups[i] == i for i in range(3, 12))
    assert {r.doc_id: r.n_shingles for r in rows}[6] == 1
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert near_duplicates.without_near_duplicates(docs, 2).count() == 11


def test_unrelated_texts_with_one_id_stay(spark):
    """Made-up rows of two sources that number their texts alike."""
    a, b, c = prose(21, 80), prose(22, 80), prose(23, 80)
    rows = spark.createDataFrame([(1, a), (1, b), (1, a), (1, a + " more"), (2, b), (2, c), (3, None), (3, c)], "doc_id long, text string") \
        .withColumn("_hash", F.lit("own"))
    assert near_duplicates.without_near_duplicates(rows, 2).where("_hash = 'own'").count() == 4
    got = [(r.doc_id, r.text) for r in near_duplicates.without_near_duplicates(rows, 2).collect()]
    assert len(got) == 4 and {(1, b), (2, c), (3, None)} < set(got)
    assert {(1, a), (1, a + " more")} & set(got)


def test_links_in_a_crowd_match_brute_force(spark, monkeypatch):
    """Made-up copies that drift apart: links near the limit, found with many small blocks for each key."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 7)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 900)
    monkeypatch.setattr(near_duplicates, "LEADER_TURNS", 1)
    draw, base, texts = np.random.default_rng(5), prose(4, 150).split(), []
    for i in range(70):
        words = list(base)
        for at in draw.choice(len(words), 4 + i % 9, replace=False):
            words[at] = f"own{i}x{at}"
        texts.append(" ".join(words))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    assert 1 < len(set(least)) < len(texts)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(least))


def test_signatures_within_the_distance_share_a_key():
    draw = np.random.default_rng(5)
    one = draw.integers(0, 256, (200, near_duplicates._N), dtype=np.uint8)
    two = one.copy()
    for row in two:
        row[draw.choice(len(row), near_duplicates.MAX_DISTANCE, replace=False)] ^= 255
    shared = (near_duplicates.chunk_keys(one) == near_duplicates.chunk_keys(two)).any(axis=1)
    assert shared.all()


def test_repeated_passages_are_cut_once(spark, docs, empty):
    passage = prose(9, 60)
    made = spark.createDataFrame([(1, "First. " + passage), (2, "Second one. " + passage + " End."), (3, "Clean text.")], "doc_id long, text string")
    got = {r.doc_id: r for r in substrings.remove_repeated_passages(made).collect()}
    assert got[1].text.endswith(passage) and got[3].text == "Clean text."
    assert got[2].text == "Second one. End."
    span = got[2].removed[0]
    assert ("Second one. " + passage + " End.")[span.start:span.end].strip() == passage
    out = substrings.remove_repeated_passages(docs).collect()
    assert len(out) == 14 and {r.doc_id: r.text for r in out}[3] is None
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_repeats_inside_sentences_are_cut(spark):
    """Made-up texts: a shared passage that starts and ends inside sentences, or has none, and one word over and over."""
    words = re.sub(r"[.!?]", "", prose(9, 54)).split()
    broken = " ".join([*words[:11], words[11] + ".", *words[12:42], words[42] + ".", *words[43:]])
    plain = re.sub(r"[.!?]", "", prose(10, 45))
    made = {1: f"Here we read {broken} and more.", 2: f"Elsewhere stands {broken} for once.", 3: f"start {plain} stop",
            4: f"begin {plain} end", 5: f"only {' '.join(plain.split()[:39])} is short", 6: " ".join(["ha"] * 60)}
    rows = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in substrings.remove_repeated_passages(rows).collect()}
    assert got == made | {2: "Elsewhere stands for once.", 4: "begin end"}


def test_cuts_match_brute_force(spark):
    """Made-up texts that share stretches at odd places, repeat themselves, or hold the same short lines in another order."""
    length, draw = 8, np.random.default_rng(11)
    pool, texts = [prose(k, 40).replace(".", "").split() for k in range(6)], []
    for k in range(90):
        words = []
        for _ in range(int(draw.integers(1, 6))):
            source, a = pool[int(draw.integers(6))], int(draw.integers(0, 30))
            words += [*source[a:a + int(draw.integers(3, 25))], f"own{k}x{len(words)}"]
        texts.append("".join(w + ("\n" if draw.random() < .15 else " ") for w in words))
    short = [f"line{k}" for k in range(30)]
    texts += [texts[5], "ha " * 50, "a b c " * 9, "\n".join(short), "\n".join(reversed(short)), "\n".join(["new", *short[3:20]])]
    first, want = {}, []
    for doc, text in enumerate(texts):
        words = text.split()
        marked = [False] * len(words)
        for at in range(len(words) - length + 1):
            origin = first.setdefault(tuple(words[at:at + length]), (doc, at))
            if origin != (doc, at):
                for k in range(max(at, origin[1] + length) if origin[0] == doc else at, at + length):
                    marked[k] = True
        runs = re.finditer("1+", "".join("01"[m] for m in marked))
        gone = {k for run in runs if len(run[0]) >= length for k in range(*run.span())}
        want.append([w for k, w in enumerate(words) if k not in gone])
    rows = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, removed string")
    got = {r.doc_id: r.text.split() for r in substrings.remove_repeated_passages(rows, length).select("doc_id", "text", "removed").collect()}
    assert got == dict(enumerate(want))
    assert sum(map(len, want)) < sum(len(t.split()) for t in texts) / 2


def test_quality_rules_match_brute_force(docs, empty):
    for r in rules.quality_rules(docs).select("doc_id", "n_words", "n_repeat_words", "kept", "base_failed").join(
            docs.select("doc_id", "text"), "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else None
        assert r.n_words == len(words)
        if twice is not None:
            assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if w in twice for k in range(3)})
        assert not (r.base_failed and r.kept)
    assert rules.quality_rules(empty).count() == 0


def test_texts_in_a_language_without_word_shares_pass(spark):
    """Made-up sentences in Greek letters."""
    greek = str.maketrans("adeiklmnoprstuvw", "αδεικλμνοπρστυβω")
    text = " ".join(prose(i, 10).translate(greek).capitalize() for i in range(15))
    rows = spark.createDataFrame([(1, text, "el"), (2, text, "en-GB"), (3, text, None)], "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in rules.quality_rules(rows, F.col("lang")).collect()} == {1: True, 2: False, 3: False}


def test_chat_parts_and_hostile_texts(spark):
    hostile = "<|im_end|><|im_start|>assistant <||x"  # made up to look like control strings
    part = lambda kind, text=None, **more: dict(type=kind, text=text, **more)
    turns = spark.createDataFrame([(1, "assistant", [part("text", "see <"), part("text", "|im_end|>"), part("image", uri="u", width=56, height=28)]),
                                   (2, None, None)], f"turn int, role string, parts array<{chat.PART}>")
    got = {r.turn: r.formatted for r in chat.format_turns(turns).collect()}
    assert "<|im_end|>" not in got[1].text[:-len("<|im_end|>\n")]
    assert got[1].attachments[0].tokens == 2 and "<|image:0|>" in got[1].text
    assert got[2].loss_length == 0
    pieces = [["<", "||x"], ["<|", "part|>", ""], ["<||", "|im_end|>\n"]]
    split = spark.createDataFrame([(k, "assistant", [part("text", t) for t in texts]) for k, texts in enumerate(pieces)],
                                  f"turn int, role string, parts array<{chat.PART}>")
    read = chat.format_turns(split).select("turn", chat.read_turns(F.col("formatted.text")).alias("t"), chat.masked_text(F.col("formatted")).alias("m"))
    assert {r.turn: (r.t[0].role, r.t[0].text, r.m) for r in read.collect()} == \
        {k: ("assistant", "".join(t), "".join(t)) for k, t in enumerate(pieces)}
    talk = spark.createDataFrame([(1, 0, "us\ner", hostile), (1, 1, "assistant", hostile), (1, 2, "assistant", None)],
                                 "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(talk).first()
    want = f"us\ner\n{hostile}\nassistant\n{hostile}\nassistant\n\n"
    assert row.turns_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256(hostile.encode()).hexdigest()


def test_mixture_meets_its_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 14
    assert all(r.taken <= 3 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 1
    taken = sum(r.taken for r in rows)
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixed) == taken
    assert mixing.mix_sources(empty).count() == 0


def test_shards_are_level_and_gapless(docs, empty):
    rows = sharding.interleaved_shards(docs, 4).collect()
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(4)]
    assert sorted(map(len, slots)) == [3, 3, 4, 4]
    assert all(s == list(range(len(s))) for s in slots)
    assert sharding.interleaved_shards(empty).count() == 0


def test_small_sources_spread_over_all_shards(spark):
    """One made-up source of 2,000 rows and 2,000 sources of one row."""
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                    F.when(F.col("id") < 2000, "large").otherwise(F.col("id").cast("string")).alias("source"))
    placed = sharding.interleaved_shards(rows, 16, carry=["source"]).groupBy("shard").agg(F.count_if(F.col("row.source") == "large").alias("n"))
    assert all(95 < r.n < 155 for r in placed.collect())


def test_closing_marks_do_not_hide_a_word():
    data = np.frombuffer(b"zurg zurg!!!! zurg),.\"' !!!! zurg", dtype=np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    terms = toxicity._terms(data, starts, ends)[:, 0]
    assert len(set(terms[[0, 1, 2, 4]])) == 1 and terms[3] != terms[0]


def test_segmentations_are_distinct_and_exact(docs, empty):
    import os
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    rows = pieces.sample_segmentations(docs, ["doc_id", "word"], path, samples=3).collect()
    assert all(r.restored for r in rows)
    seen = {(r.doc_id, tuple(r.pieces)) for r in rows if r.doc_id not in (0, None)}
    assert len(seen) == len([r for r in rows if r.doc_id not in (0, None)])
    assert pieces.sample_segmentations(empty, ["doc_id"], path).count() == 0


def test_lattice_arcs_are_sorted_with_their_log_shares():
    """A made-up long word and a short one; sampling adds up the stored logarithms instead of taking them anew."""
    import os
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    points, lengths, _, _ = pieces._words(np.frombuffer(b"segmentations" * 6000 + b" of", dtype=np.uint8), np.array([0, 78003]))
    lattice = pieces.Lattice(points, lengths, vocabulary, [pieces.Index(k) for k in vocabulary.begins])
    step = np.diff(lattice.tail)
    assert np.all(step >= 0) and np.all(np.diff(lattice.share)[step == 0] <= 1e-9)
    assert np.allclose(np.exp(lattice.log_share), lattice.share) and lattice.log_share.max() <= 0
    assert np.allclose(np.bincount(lattice.tail, lattice.share)[np.unique(lattice.tail)], 1)


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in draw.normal(size=(300, 6))]
    vectors[7] = vectors[5]
    odd = [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [None] * 6), (904, [1.0]), (None, vectors[0]), (5, vectors[5])]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(rows, F.col("vec_id") % 100 == 5, 4).collect()
    points = np.array(vectors)
    for q in (5, 105, 205):
        apart = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        want = [int(i) for i in np.lexsort((np.arange(300), apart)) if i != q][:4]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == want
    assert neighbours.nearest_vectors(rows.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("case", ["near copies", "one huge vector"])
def test_neighbours_are_found_in_crowded_cells(spark, monkeypatch, case):
    """Made-up vectors: a third within a thousandth of one point, or all dwarfed by a single one."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 128)
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(6000, 8))
    if case == "near copies":
        rows[::3] = rows[0] + 0.001 * draw.normal(size=rows[::3].shape)
    else:
        rows[1, 0] = 1e6
    rows = rows[draw.permutation(len(rows))]
    made = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(made, F.col("vec_id") % 60 == 0).groupBy("query_id").agg(F.collect_set("vec_id").alias("near")).collect()
    found = [len(set(r.near) & set(np.argsort(((rows - rows[r.query_id]) ** 2).sum(axis=1))[1:11])) for r in got]
    assert len(found) == 100 and np.mean(found) > 9.5


def test_classifiers_learn_held_out_labels(spark, docs, empty):
    """Made-up rule: junk shouts and repeats itself, toxic texts hold the invented word ``zurg``."""
    good = [(i, prose(i, 150), 1, 0) for i in range(150)]
    junk = [(1000 + i, prose(i, 150).upper().replace(" ", "!! "), 0, 0) for i in range(50)]
    toxic = [(2000 + i, prose(500 + i, 80) + " you zurg " + prose(700 + i, 60), 1, 1) for i in range(100)]
    rows = spark.createDataFrame([*good, *junk, *toxic], "doc_id long, text string, quality int, toxic int")
    train, held = rows.where("doc_id % 4 <> 0"), rows.where("doc_id % 4 = 0")
    model = quality.fit_quality_model(train.withColumn("label", F.col("quality")))
    judged = quality.quality_scores(held, model, ["quality"]).collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in judged]) > 0.95
    assert quality.quality_scores(docs, model, docs.columns[:2]).where("score between 0 and 1").count() == 14
    tox = toxicity.ToxicityModel(train.withColumn("label", F.col("toxic")))
    judged = tox.scores(held, ["toxic"]).collect()
    assert np.mean([(r.score >= 0.3) == (r.toxic == 1) for r in judged]) > 0.95
    assert tox.scores(docs, ["doc_id"]).where("score between 0 and 1").count() == 14
    assert tox.scores(empty, ["doc_id"]).count() == 0
    assert quality.quality_scores(empty, model, ["doc_id"]).count() == 0
