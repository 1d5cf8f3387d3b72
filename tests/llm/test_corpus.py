"""Corpus operators on small made-up texts, odd rows included."""

import base64
import math
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from transitflow.llm import bpe, decontamination, language, line_dedup, near_duplicates, quality, surrogates, textblocks, token_files, url_rules, vector_search
from transitflow.llm.queries import tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, lang string, key string, row string, doc string, hash long"


def made_up(count: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(count))


LONG = made_up(30_000, 1)
ODD = [(None, "no key here"), (1, None), (2, ""), (3, LONG), (3, LONG), (4, "same words"), (5, "same words"), (6, "\n\n é 😀 it's"), (7, "!!")]


def odd_rows(spark):
    """NULLs, empty and long texts, ties, repeated rows, and columns named like inner ones."""
    return spark.createDataFrame([(*r, "en", "k", "r", "d", 1) for r in ODD], SCHEMA)


def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pieces_equal_the_split_pattern():
    rng = random.Random(3)
    letters = [*"aabst 's'  \n\t1.!é日😀", "'ll", "'re"]
    for _ in range(500):
        texts = [None if rng.random() < 0.1 else "".join(rng.choices(letters, k=rng.randint(0, 25))) for _ in range(4)]
        block = textblocks.block_of(pa.array(texts, pa.string()))
        starts, before = textblocks.pretokens(block)
        got = [[block.piece(starts[i], starts[i + 1]).decode() for i in range(before[k], before[k + 1])] for k in range(4)]
        assert got == [regex.findall(PATTERN, t or "") for t in texts]


def test_bpe_equals_tiktoken_and_decodes(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.encode(odd_rows(spark), path, decoded=True).collect()
    assert sorted((r["doc_id"] or 0, r["ids"], bytes(r["decoded"]).decode()) for r in rows) == sorted(
        (i or 0, plain.encode_ordinary(t or ""), t or "") for i, t in ODD
    )
    assert bpe.encode(no_rows(spark), path).count() == 0


def test_token_table_round_trip(spark, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_table(odd_rows(spark), path, str(tmp_path / "t"), end_id=2)
    rows = sorted(token_files.read_token_index(spark, str(tmp_path / "t")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 3, 4, 5, 6, 7]
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]
    assert rows[1]["n_tokens"] == rows[2]["n_tokens"] == 1


@pytest.mark.parametrize("count", [1, 5, 2000])
def test_elias_fano_selects_every_value(count):
    values = np.cumsum(np.random.default_rng(count).integers(0, 900, count))
    code = token_files.EliasFano.of(values)
    assert (code.all() == values).all()
    assert [code.select(i) for i in range(0, count, 7)] == values[::7].tolist()


def test_language_gradients_and_odd_texts(spark):
    tagger = language.ByteTagger.random(["a", "b"], 4, np.random.default_rng(0))
    windows, labels = np.random.default_rng(1).integers(0, 5, (6, 8)), np.array([0, 1] * 4)
    _, grads = tagger.gradients(windows, labels)
    for weight, grad in zip(tagger.parameters(), grads, strict=True):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        old, loss = weight[at], []
        for step in (0.01, -0.01):
            weight[at] = old + step
            loss.append(tagger.gradients(windows, labels)[0])
        weight[at] = old
        assert (loss[0] - loss[1]) / 0.02 == pytest.approx(float(grad[at]), rel=0.05, abs=1e-4)
    found = odd_rows(spark).select("text", language.identify(tagger, F.col("text")).alias("x")).collect()
    assert all((r["x"]["lang_pred"] == "und") == (not regex.search(r"\p{L}", r["text"] or "")) for r in found)
    assert language.fit(no_rows(spark)).languages == []


def test_language_learns_two_alphabets():
    texts = [made_up(40, i).translate(str.maketrans("abcde", "vwxyz") if i % 2 else {}) for i in range(60)]
    tagger = language.train(texts, ["one", "two"] * 30, rounds=60)
    fresh = [made_up(30, 99), made_up(30, 98).translate(str.maketrans("abcde", "vwxyz"))]
    assert language.pooled(tagger, pa.array(fresh)).argmax(axis=1).tolist() == [0, 1]


def test_quality_trees_and_odd_texts(spark):
    rng = np.random.default_rng(0)
    x = rng.random((800, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert ((quality.train(x, y).predict(x) > 0.5) == y).mean() > 0.97
    scores = odd_rows(spark).select(quality.score(quality.train(np.zeros((0, len(quality.FEATURES))), np.zeros(0)), F.col("text")).alias("s")).collect()
    assert [r["s"] for r in scores] == [0.5] * len(ODD)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (400, 40)).astype(float)
    vectors[50] = vectors[51]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 40), (902, [])]
    stored = vector_search.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=1)
    found = vector_search.top_k(stored.where("vec_id % 100 = 0"), stored, 7).collect()
    want = []
    for q in range(0, 400, 100):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        want += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(order)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert vector_search.top_k(stored.where("vec_id < 0"), stored, 7).count() == 0


def test_url_rules(spark):
    rules = [url_rules.site_rule("org/", "allow"), url_rules.site_rule("a.org/en/1", "block"), url_rules.word_rule("pills")]
    urls = ["http://A.org/en/12?x", "http://b.a.org/en/2", "https://xorg/", "http://pills.net/", "http://mypills.net", None, "no url", "http://org"]
    rows = url_rules.judge(spark.createDataFrame([(u, "h") for u in urls], "url string, host string"), rules).collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == [
        ("a.org/en/1", "block"), ("org/", "allow"), (None, "allow"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]
    assert rows[0]["host"] == "a.org" and rows[5]["path"] == ""


def test_repeated_passages_go_once(spark):
    passage, own = "\n".join(made_up(20, i) for i in range(3)), made_up(12, 50)
    docs = spark.createDataFrame([(1, passage), (2, f"{own}\n{passage}\n\nend"), (3, "short\nline"), (4, "short\nline")], "doc_id long, text string")
    got = dict(line_dedup.remove_repeats(docs).collect())
    assert got == {1: passage, 2: f"{own}\n\nend", 3: "short\nline", 4: "short\nline"}
    odd = line_dedup.remove_repeats(odd_rows(spark))
    assert odd.columns == odd_rows(spark).columns and sorted(map(str, odd.collect())) == sorted(map(str, odd_rows(spark).collect()))
    assert line_dedup.remove_repeats(no_rows(spark)).count() == 0


def test_repeated_passage_inside_a_line_goes(spark):
    passage = made_up(50, 31)
    docs = [(1, f"{made_up(9, 1)} {passage} {made_up(70, 2)}"), (2, f"{made_up(33, 3)} {passage} {made_up(5, 4)}\n"), (3, "ha " * 2000)]
    got = dict(line_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    assert got == {1: docs[0][1], 2: f"{made_up(33, 3)} {made_up(5, 4)}\n", 3: "ha "}


def test_rare_words_near_passages_are_counted_in_small_groups(monkeypatch):
    # Made-up items of random words, and random words near 50 passages.
    rng = np.random.default_rng(3)
    words = [rng.integers(0, 60, 12).astype(np.uint64) for _ in range(5)]
    vocabulary = decontamination.Vocabulary(np.concatenate(words))
    items = decontamination.Items(list(range(5)), words, vocabulary, rng.random(len(vocabulary)).astype(np.float32))
    rare = decontamination.RareWords.of(items)
    passage, term = rng.integers(0, 50, 900), rng.integers(0, len(vocabulary), 900)
    of_list = [{t for t in range(len(vocabulary)) if n in rare.item[rare.before[t] : rare.before[t + 1]]} for n in range(10)]
    wanted = [(p, n) for p in range(50) for n in range(10) if len(of_list[n] & set(term[passage == p])) >= rare.least[n]]
    monkeypatch.setattr(decontamination, "_CELLS", 70)  # seven passages at once
    assert 0 < len(wanted) < 500 and list(zip(*rare.related(passage, term), strict=True)) == wanted
    nothing = np.zeros(0, np.int64)
    assert [len(x) for x in rare.related(nothing, nothing)] == [0, 0]


def test_fingerprints_are_the_least_grams_of_each_stretch(spark):
    # Made-up texts of few different words, so that grams repeat; one is shorter than a gram and one than a stretch.
    texts = [" ".join("abcd"[i * i * k // 7 % 4] for i in range(n)) for k, n in ((1, 2), (2, 4), (3, 90), (5, 200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    hashed = {r["w"]: r["h"] for r in spark.sql("SELECT w, hash(w) AS h FROM VALUES 'a', 'b', 'c', 'd' AS t(w)").collect()}
    wanted = set()
    for doc, words in enumerate(map(str.split, texts)):
        grams = range(len(words) - 2)
        chosen, last = {min(grams[i : i + 6], key=lambda j: (hashed[words[j]], j)) for i in grams}, {}
        for i in sorted(chosen):
            wanted.add((doc, i, last.get(tuple(words[i : i + 3]))))
            last[tuple(words[i : i + 3])] = i
    marks = F.explode(line_dedup.fingerprints(F.split("text", " "), 8, 3)).alias("m")
    found = docs.select("doc", marks).select("doc", "m.*").collect()
    assert {(r["doc"], r["i"], r["before"]) for r in found} == wanted and len(found) == len(wanted)
    named = {(r["gram"], " ".join(texts[r["doc"]].split()[r["i"] : r["i"] + 3])) for r in found}
    assert len(named) == len({g for g, _ in named}) == len({t for _, t in named})


def test_near_duplicates(spark):
    text = made_up(300, 7)
    near, far = text.replace(text.split()[150], "changed", 1), made_up(300, 8)
    docs = spark.createDataFrame([(1, text), (2, near), (3, far), (4, text.upper())], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in near_duplicates.keep_one_of_each(docs).collect()) == [1, 3]
    kept = near_duplicates.keep_one_of_each(odd_rows(spark))
    assert kept.columns == odd_rows(spark).columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7]
    assert near_duplicates.keep_one_of_each(no_rows(spark)).count() == 0


def test_similar_pair_in_a_crowd_with_one_template(spark):
    # All texts share a template and most are below the limit to each other; some pairs are similar.
    template = made_up(300, 60)
    own = [made_up(60, 1000 + i) for i in range(400)]
    texts = [f"{template} {x}" for x in own] + [f"{template} {x} {made_up(8, 5000 + i)}" for i, x in enumerate(own[::10])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(docs, similar=0.9)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(400))


def test_similar_texts_share_a_leading_shingle():
    rng = np.random.default_rng(4)
    common = np.arange(0, 300, 3, dtype=np.uint32)
    for _ in range(2000):
        a = rng.choice(300, rng.integers(1, 60), replace=False)
        b = np.unique(np.concatenate([a[rng.random(len(a)) < 0.9], rng.choice(300, rng.integers(0, 6))]))
        a, b = sorted((np.sort(a).astype("<u4"), b.astype("<u4")), key=len)
        if len(a) and near_duplicates.similarity(a.tobytes(), b.tobytes()) >= 0.8:
            x, y = (near_duplicates.leading_shingles(t.tobytes(), common, common % 7, 0.8) for t in (a, b))
            shared = math.ceil((len(a) + len(b)) * 0.8 / 1.8 - 1e-9)
            assert np.intersect1d(x[: len(a) - shared + 1], y[: len(b) - shared + 1]).size


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    element = rng.integers(1, 2**62, 600).astype(np.uint64)
    a, b = rng.integers(1, 9, 600), rng.integers(1, 9, 600)
    found = [
        near_duplicates.signatures(textblocks.mix(np.tile(element, 2) + np.uint64(s)), np.concatenate([a, b]), np.repeat([0, 1], 600), 2) for s in range(60)
    ]
    assert np.mean([x[0] == x[1] for x in found]) == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)


def test_surrogates(spark):
    # Addresses, numbers and names are made up.
    docs = spark.createDataFrame(
        [(1, "Mail ann.lee@site.example or +1 (383) 555-6083, Mrs. Anna Lee"), (2, "ann.lee@site.example; password=abcdef123456 at 10.1.2.3")], "doc_id long, text string"
    )
    got = dict(surrogates.replace_personal_data(docs, "s").collect())
    for value in ("ann.lee@", "555-6083", "Lee", "abcdef123456", "10.1.2.3"):
        assert value not in got[1] + got[2]
    address = regex.search(r"\S+@\S+\.example", got[1])[0]
    assert address in got[2] and regex.search(r"\+\d \(\d{3}\) \d{3}-\d{4}, Mrs\. \p{Lu}\p{Ll}+ \p{Lu}\p{Ll}+$", got[1])
    same = surrogates.replace_personal_data(odd_rows(spark), "s")
    assert sorted(map(str, same.collect())) == sorted(map(str, odd_rows(spark).collect()))
    assert surrogates.replace_personal_data(no_rows(spark), "s").count() == 0


def test_whole_secrets_are_replaced(spark):
    # All secrets are made up.
    secrets = ["k3" * 150, "eyJhbGci.eyJzdWIi.c2lnbmF0", "P@ssw0rd!23", "abcdef123456", "correct horse 7", "#$%&#$%&#"]
    texts = [f"token={secrets[0]} end", f"token={secrets[1]}, end", f"password={secrets[2]} end", f'{{"password": "{secrets[3]}"}} end', f"secret: '{secrets[4]}' end", f"password: {secrets[5]} end"]
    got = dict(surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "s").collect())
    for i, value in enumerate(secrets):
        before, after = texts[i].split(value)
        assert got[i].startswith(before) and got[i].endswith(after) and len(got[i]) == len(texts[i])
        assert not any(part in got[i] for part in regex.findall(r"\w{4,}", value)) and value not in got[i]


def test_people_keep_one_surrogate_in_a_text(spark):
    # The people are made up.
    texts = ["Mrs. Zelda Quill called. Zelda Quill said that Quill and Zelda agree. The end", "Then Anna Lee spoke. Lee left.", "At 9 P.M. The show began. The end"]
    got = dict(surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "s").collect())
    name = r"\p{Lu}\p{Ll}+"
    assert regex.fullmatch(rf"Mrs\. ({name}) ({name}) called\. \1 \2 said that \2 and \1 agree\. The end", got[0])
    assert regex.fullmatch(rf"Then {name} ({name}) spoke\. \1 left\.", got[1]) and not regex.search("Quill|Zelda|Lee", got[0] + got[1])
    assert got[2].endswith("show began. The end")


def test_different_people_stay_different(spark):
    # The people are made up.
    first = ["Emma", "Nora", "Anna", "Zelda", "Zora", "Wilma", "Hedda", "Freya", "Greta", "Ida", "Jutta", "Runa", "Tilda", "Undine", "Yara"]
    people = [f"Mrs. {f} {s}" for f in first for s in ("Lee", "Quill")] + ["Mr. John F. Quill", "Mr. John G. Quill", "Mr. Emma Lee"]
    got = surrogates.replace_personal_data(spark.createDataFrame([(1, "; ".join(people))], "doc_id long, text string"), "s").first()["text"].split("; ")
    assert len(set(got)) == len(people) and not set(got) & set(people)
    assert all(regex.fullmatch(r"Mrs?\. \p{Lu}\p{Ll}+ (\p{Lu}\. )?\p{Lu}\p{Ll}+", x) for x in got)


def test_ordinary_names_and_numbers(spark):
    # People and numbers are made up.
    texts = {
        "Dr. Keller": r"Dr\. N", "John F. Kellerman": r"N \p{Lu}\. N", "Jane O'Neil": "N N", "Mrs. McDonald": r"Mrs\. N", "Anna Smith-Jones": "N N",
        "Frau Dr. Jutta von Quill": r"Frau Dr\. N von N", "Mr. J.R. Quill": r"Mr\. \p{Lu}\.\p{Lu}\. N", "no 123-45-6789": r"no \d{3}-\d\d-\d{4}", "card 5105 1051 0510 5100": r"card \d{4}( \d{4}){3}",
    }
    kept = ["order 5105 1051 0510 5101", "At 9 P.M. The show began", "Part 12-34-5678"]
    docs = spark.createDataFrame(list(enumerate([*texts, *kept])), "doc_id long, text string")
    got = dict(surrogates.replace_personal_data(docs, "s").collect())
    for i, (old, form) in enumerate(texts.items()):
        assert regex.fullmatch(form.replace("N", r"\p{Lu}\p{Ll}+"), got[i]) and got[i] != old, got[i]
        assert not set(regex.findall(r"[\w'-]{4,}", old)) & set(regex.findall(r"[\w'-]{4,}", got[i])) - {"Frau", "card"}
    assert [got[len(texts) + i] for i in range(len(kept))] == kept


def test_benchmark_items_are_found(spark):
    item, other = made_up(30, 70), made_up(30, 71)
    reworded = item.split()
    reworded[3:6] = ["some", "other"]
    docs = [(i, made_up(200, i)) for i in range(100, 130)]
    docs += [(1, f"{made_up(90, 1)} {item} {made_up(90, 2)}"), (2, f"{made_up(50, 3)} {' '.join(reworded)}"), (None, item), (4, None), (5, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(table, benchmark)
    assert sorted((r["doc_id"] or 0, r["item_id"]) for r in found.collect()) == [(0, 1), (1, 1), (2, 1)]
    assert decontamination.without_leaks(table, benchmark).count() == len(docs) - 3
    assert decontamination.find_leaks(table, benchmark.where("false")).count() == 0
    clean = spark.createDataFrame([(None, "clean, without a key"), (1, "clean, with a leaking text's key")], "doc_id long, text string")
    assert decontamination.without_leaks(table.union(clean), benchmark).count() == len(docs) - 3 + 2


def test_item_with_clauses_in_another_order_is_found_by_its_meaning(spark):
    a, b, c, answer = (made_up(n, 80 + n) for n in (11, 12, 13, 14))
    item, moved = f"{a} {b} {c} {answer}", f"{c} {b} {a} {answer}"
    words = item.split()
    few = " ".join(w if i % 2 else f"other{i}" for i, w in enumerate(words[:-14])) + " " + made_up(14, 90)  # half of the question, another answer
    docs = [(i, made_up(200, i)) for i in range(100, 130)] + [(1, f"{made_up(90, 1)} {moved} {made_up(90, 2)}"), (2, f"{made_up(90, 3)} {few}")]
    benchmark = spark.createDataFrame([(1, item), (2, made_up(40, 91))], "item_id long, text string")
    (found,) = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert (found["doc_id"], found["item_id"]) == (1, 1) and found["share"] < decontamination.PARAPHRASE and found["cosine"] >= decontamination.CLOSE


def test_words_that_meet_in_passages_without_an_item_are_alike(spark):
    # Made-up items without a common word, and texts that have one word of each.
    hashed = [decontamination._hashed_words(pa.array([" ".join(f"{side}{i}" for i in range(10))]))[0] for side in ("left", "right")]
    vocabulary = decontamination.Vocabulary(np.concatenate(hashed))
    items = decontamination.Items([1, 2], hashed, vocabulary, np.ones(len(vocabulary), np.float32))
    texts = spark.createDataFrame([(i, "so left0 goes with right0") for i in range(40)], "key long, text string")
    assert decontamination.related_passages(texts, items).count() == 0

    def likeness(texts):
        basis = decontamination.latent_basis(decontamination.known_words(texts, vocabulary), items, components=2)
        a, b = (basis[vocabulary.find(side[:1])[1][0]] for side in hashed)
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b)

    assert abs(likeness(texts.where("false"))) < 1e-5 and likeness(texts) > 0.5


def test_every_item_of_a_large_benchmark_is_found(spark):
    # The last items share no word with the others.
    items = [made_up(20, 2000 + i) for i in range(600)] + [made_up(20, 3000 + i).translate(str.maketrans("abcdefghij", "qrstuvwxyz")) for i in range(40)]
    benchmark = spark.createDataFrame([(i, x) for i, x in enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{made_up(40, i)} {x}") for i, x in enumerate(items) if i % 10 == 0], "doc_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(0, 640, 10)]


def test_a_passage_with_an_answer_and_few_rare_words_takes_part(spark):
    # Made-up item of 20 words, and a text that has eight of its commonest words in order, its answer among them.
    words = [f"word{i}" for i in range(20)]
    kept = words[:3] + words[-5:]
    hashed = decontamination._hashed_words(pa.array([" ".join(words)]))[0]
    vocabulary = decontamination.Vocabulary(hashed)
    weight = np.full(len(vocabulary), 2, np.float32)
    weight[vocabulary.find(decontamination._hashed_words(pa.array([" ".join(kept)]))[0])[1]] = 1
    items = decontamination.Items(["item"], [hashed], vocabulary, weight)
    assert decontamination.is_leak(hashed, decontamination._hashed_words(pa.array([" ".join(kept)]))[0], 0.7)[0]
    texts = spark.createDataFrame([(1, " ".join(kept)), (2, "nothing of it"), (3, " ".join(words))], "key long, text string")
    found = {r["key"]: r["items"] for r in decontamination.related_passages(texts, items).collect()}
    assert found == {1: [], 3: [0]}
