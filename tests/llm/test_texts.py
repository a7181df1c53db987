"""Chat format, fingerprints, toxicity, licences and the language model on small made-up texts."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from loupe.llm import language_model, licenses, toxicity
from loupe.llm.chat import conversation_digests, format_conversations, parse
from loupe.llm.fingerprints import GRAM, WINDOW, with_fingerprints, winnow
from loupe.llm.text_arrays import hash_code_points
from tests.llm.helpers import documents, odd_documents, sentence

#: Made-up turns that hold the format's own marks, escaped marks, and odd values.
TURNS = [(1, 0, "user", "plain"), (1, 1, "assistant", "a <|end|> b <|turn|>user<|text|>c"), (1, 2, "user", r"<\|end|> <\\|text|> <| <\|"),
         (1, 3, "assistant", r"ends with <"), (2, 0, "assistant", None), (2, 0, None, "no role"), (2, None, "user", "no turn"),
         (3, 5, "assistant", "twice"), (3, 5, "assistant", "twice"), (None, 0, "<|text|>", "no conversation"), (4, 0, "user", ""), (4, 1, "assistant", "é😀\n")]


def test_formatted_turns_read_back_unchanged(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns)
    found = {row["conv_id"]: row for row in formatted.withColumn("turns", parse(formatted["formatted"])).collect()}
    digests = {row["conv_id"]: row for row in conversation_digests(formatted).collect()}
    for conversation in {row[0] for row in TURNS}:
        rows = sorted((row[1:] for row in TURNS if row[0] == conversation),
                      key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "", row[2] or ""))
        assert [tuple(turn) for turn in found[conversation]["turns"]] == [(role or "", text or "") for _, role, text in rows]
        assert digests[conversation]["n_turns"] == len(rows)
        learnt = "".join(text or "" for _, role, text in rows if role == "assistant")
        assert digests[conversation]["loss_chars"] == len(learnt)
    assert "plain" in found[1]["formatted"] and r"a <\|end|> b" in found[1]["formatted"]
    assert format_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("window", [1, 2, 5, 40])
def test_winnowing_selects_the_rightmost_smallest_hash_of_each_window(window):
    rng = random.Random(window)
    texts = ["".join(rng.choice("ab") for _ in range(size)) for size in (0, 1, 3, 7, 8, 30, 200, 0, 5)]
    points = np.array([ord(char) for text in texts for char in text], dtype=np.uint32)
    offsets = np.cumsum([0, *map(len, texts)])
    grams, first = hash_code_points(points, offsets, 3)
    found, bounds = winnow(points, offsets, 3, window)
    for at in range(len(texts)):
        own = [int(gram) >> 32 for gram in grams[first[at]:first[at + 1]]]
        chosen = set()
        for start in range(max(1, len(own) - window + 1) if own else 0):
            part = own[start:start + window]
            chosen.add(start + max(place for place, gram in enumerate(part) if gram == min(part)))
        assert [(int(value) >> 32, int(value) & 0xFFFFFFFF) for value in found[bounds[at]:bounds[at + 1]]] == [(own[place], place) for place in sorted(chosen)]


def test_shared_passages_share_fingerprints(spark):
    rng = random.Random(4)
    passage = sentence(rng, 40)[:GRAM + WINDOW - 1]
    rows = [(0, f"{sentence(rng, 30)} {passage} end", f"start {passage} {sentence(rng, 50)}"), (1, "same é", "same é"), (2, None, ""), (3, sentence(rng, 99), "zz")]
    found = with_fingerprints(spark.createDataFrame(rows, "doc_id long, a string, b string"), {"print": "a", "other": "b"}, {"near": ("a", "b")}).collect()
    assert 0 < found[0]["near"] < 1 and found[1]["near"] == found[2]["near"] == 1 and found[3]["near"] == 0
    assert found[1]["print"] == found[1]["other"] != "" and found[2]["print"] == ""


def test_short_texts_that_keep_half_their_content_stay_alike(spark):
    rng = random.Random(9)
    texts = [sentence(rng, 40)[:size] for size in range(30, 94) for _ in range(3)]
    rows = [(text, text[:len(text) - len(text) // 2] + sentence(rng, 40)[:len(text) // 2]) for text in texts]
    found = with_fingerprints(spark.createDataFrame(rows, "a string, b string"), {}, {"near": ("a", "b")}).collect()
    assert len(found) == len(texts) and all(0 < row["near"] < 1 for row in found)


def test_toxicity_finds_the_sentence_at_fault(spark):
    # "grumbo" stands for an insult; labels are known for whole documents only.
    rng = random.Random(2)
    rows, labels = [], []
    for doc_id in range(400):
        parts = [sentence(rng, 8) for _ in range(rng.randint(1, 9))]
        if doc_id % 4 == 0:
            parts[rng.randrange(len(parts))] += " grumbo now"
        rows.append((doc_id, ". ".join(parts), "en", "s", 0))
        labels.append((doc_id, int(doc_id % 4 == 0)))
    labels += [(None, 1), (5, None), (7, 0)]
    docs = documents(spark, rows + odd_documents()[60:])
    model = toxicity.fit(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = toxicity.score(docs, model).collect()
    assert len(scored) == docs.count()
    unseen = {row["doc_id"] for row in docs.where(toxicity.is_held_out(docs["doc_id"])).collect()}
    right = [(row["toxicity"] >= 0.5) == (row["doc_id"] % 4 == 0) for row in scored if row["source"] == "s" and row["doc_id"] in unseen]
    assert np.mean(right) > 0.97
    guilty = [row["offending"] for row in scored if row["source"] == "s" and row["toxicity"] >= 0.5]
    assert np.mean([len(found) == 1 and "grumbo" in found[0] for found in guilty]) > 0.95
    assert all(row["toxicity"] == 0 and not row["offending"] for row in scored if not (row["text"] or "").strip())


def test_toxicity_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(documents(spark), labels)
    assert all(row["toxicity"] < 0.5 for row in toxicity.score(documents(spark), model).collect() if len(row["text"] or "") < 5000)
    assert toxicity.score(documents(spark, []), model).count() == 0


def test_licences_are_named_and_other_text_is_left_alone(spark):
    rng = random.Random(6)
    plain = [sentence(rng, 12) for _ in range(300)]
    model = licenses.train(plain)
    texts = {"Released under the MIT License.": "MIT", "licensed under the apache license, version 2.0": "Apache-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL", "All rights reserved.": "proprietary",
             "Licensed under CC BY-NC 4.0.": "CC-BY-NC", "Licensed under CC BY-SA 4.0.": "CC-BY-SA"}
    rows = [(500 + at, f"{plain[at]}\n{text}\n{plain[at + 1]}", "en", "s", 0) for at, text in enumerate(texts)]
    found = {row["doc_id"]: row for row in licenses.find_licenses(documents(spark, rows + odd_documents()[60:]), model).collect()}
    assert [found[500 + at]["license"] for at in range(len(texts))] == list(texts.values())
    assert [found[500 + at]["paragraph"] for at in range(len(texts))] == list(texts)
    assert all(found[doc_id]["license"] is None for doc_id in (100, 101, 102, 103, 106))


def test_wrapped_and_several_licences_are_found(spark):
    rng = random.Random(7)
    plain = [sentence(rng, 12) for _ in range(300)]
    # Made-up copyright line above the usual wrapped headers.
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:")
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    texts = [f"Copyright (c) 2001, Nobody.\nAll rights reserved.\n\n{bsd}\n\n{plain[0]}", f"{plain[1]}\n\n{gpl}\n\n{plain[2]}",
             gpl.replace("General", "Lesser General"), f"{gpl}\n\n{plain[3]}\nReleased under the MIT License.\n{plain[4]}"]
    rows = [(at, text, "en", "s", 0) for at, text in enumerate(texts)]
    found = licenses.find_licenses(documents(spark, rows), licenses.train(plain)).orderBy("doc_id").collect()
    assert [row["license"] for row in found[:3]] == ["BSD", "GPL", "LGPL"]
    assert found[0]["paragraph"] == bsd
    assert {"GPL", "MIT"} <= {notice["license"] for notice in found[3]["all_notices"]}
    assert all(row["notices"] == len(row["all_notices"]) for row in found)


def test_language_model_prefers_the_language_it_saw(spark):
    rng = random.Random(8)
    rows = [(at, sentence(rng, 150), "en", "s", 0) for at in range(150)]
    docs = documents(spark, rows * 20)  # trained as the corpus job does
    alphabet, network = language_model.fit(docs.coalesce(1))
    shuffled = ["".join(rng.sample(text, len(text))) for _, text, *_ in rows[:40]]
    odd = [(1000 + at, text, "en", "s", 0) for at, text in enumerate(shuffled)] + odd_documents()[60:]
    found = language_model.score(documents(spark, rows[:40] + odd), alphabet, network).collect()
    assert len(found) == 40 + len(odd)
    means = {row["doc_id"]: row["mean_log_likelihood"] for row in found}
    assert np.mean([means[at] for at in range(40) if at != 5]) > np.mean([means[1000 + at] for at in range(40)]) + 0.3
    assert means[100] is None and means[101] is None


def test_language_model_tells_rare_characters_apart(spark):
    rng = random.Random(3)
    common = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)]))
    # Made-up texts: most in Latin letters, a few that repeat one Greek word.
    texts = ["".join(rng.choices(common, k=600)) for _ in range(200)] + ["αβγδεζηθ" * 60] * 20
    alphabet, network = language_model.fit(documents(spark, [(at, text, "en", "s", 0) for at, text in enumerate(texts)]).coalesce(1), stride=3)
    assert set(map(chr, alphabet)) == set("".join(texts))
    greek = [texts[-1], "".join(rng.sample(texts[-1], len(texts[-1])))]
    right, shuffled = language_model.score(documents(spark, [(at, text, "el", "s", 0) for at, text in enumerate(greek)]), alphabet, network).orderBy("doc_id").collect()
    assert right["mean_log_likelihood"] > shuffled["mean_log_likelihood"] + 0.3


def test_language_model_trains_on_every_character_once():
    side = language_model.SIDE
    # Every character is different, with places between texts among them.
    symbols = np.arange(5003 + 2 * side, dtype=np.int32)
    symbols[:side] = symbols[-side:] = symbols[700:700 + side] = 0
    runs = [language_model.chosen_runs(symbols, turn, language_model.STRIDE) for turn in range(language_model.ROUNDS)]
    seen = np.concatenate([part[:, side:-side].ravel() for part in runs])
    assert sorted(seen[seen > 0]) == sorted(symbols[symbols > 0])
    whole = np.concatenate(runs)
    assert all((np.diff(run[run > 0]) >= 1).all() for run in whole)


def test_language_model_steps_follow_the_slope():
    rng = np.random.default_rng(2)
    size, side = 12, language_model.SIDE
    network = rng.standard_normal(len(language_model.initial_network(np.arange(size - 2)))) * 0.3
    runs = rng.integers(1, size, (3, 10 + 2 * side)).astype(np.int32)
    runs[1, side + 4:side + 8] = 0
    shift = np.zeros(len(network), dtype=np.float32)
    # From empty memories, the first one ends up as a tenth of the slope.
    memory = [np.zeros_like(shift), np.full_like(shift, 1e-8)]
    language_model._train(network.astype(np.float32), size, runs, 0.01, memory)

    def loss(flat: np.ndarray) -> float:
        embedded, offset, output, bias, group_output, group_bias = language_model._unpack(flat, size)
        width, found = language_model._group_width(size), []
        for run in runs:
            for at in range(side, len(run) - side):
                if run[at]:
                    around = [*run[at - side:at], *run[at + 1:at + 1 + side]]
                    hidden = np.maximum(offset + sum(embedded[place][symbol] for place, symbol in enumerate(around)), 0)
                    groups, logits = np.exp(group_output @ hidden + group_bias), np.exp(output @ hidden + bias)
                    group = run[at] // width
                    found.append(np.log(groups[group] / groups.sum() * logits[run[at]] / logits[group * width:(group + 1) * width].sum()))
        return -np.mean(found)

    for at in [*rng.integers(0, len(network), 60), *range(len(network) - 20, len(network))]:
        shift[:] = 0
        shift[at] = 1e-4
        assert memory[0][at] * 10 == pytest.approx((loss(network + shift) - loss(network - shift)) / 2e-4, abs=1e-4)


def test_language_model_sums_frequent_characters_in_small_pieces():
    rng = np.random.default_rng(4)
    side = language_model.SIDE
    symbols = np.where(rng.random(16_000) < 0.9, 2, rng.integers(1, 40, 16_000)).astype(np.int32)
    back = rng.standard_normal((len(symbols) + 2 * side, language_model.HIDDEN)).astype(np.float32)
    tracemalloc.start()
    found, sums = language_model._sums_by_symbol(symbols, back)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4_000_000
    assert found.tolist() == sorted(set(symbols.tolist()))
    for place, step in enumerate([*range(-side, 0), *range(1, side + 1)]):
        for at, symbol in enumerate(found):
            wanted = back[np.flatnonzero(symbols == symbol) + side - step].sum(axis=0, dtype=np.float64)
            np.testing.assert_allclose(sums[place, at], wanted, atol=1e-2)


def test_language_model_scores_equal_a_plain_computation():
    rng = np.random.default_rng(1)
    alphabet = np.array(sorted(map(ord, "abcCé ")), dtype=np.uint32)
    network = rng.standard_normal(len(language_model.initial_network(alphabet))).astype(np.float32) * 0.3
    side = language_model.SIDE
    texts = ["", "a", "Cab é?", "bb" * 30]
    column = pa.array(texts)
    embedded, offset, output, bias, group_output, group_bias = language_model._unpack(network, len(alphabet) + 2)
    width = len(output) // len(group_output) + (len(output) % len(group_output) > 0)
    _, _, data, offsets = next(language_model.text_blocks(column))
    sizes, sums = language_model.Scorer(alphabet, network).sums(data, offsets)
    for text, size, found in zip(texts, sizes, sums, strict=True):
        symbols = [0] * side + [alphabet.tolist().index(ord(char)) + 2 if ord(char) in alphabet else 1 for char in text] + [0] * side
        total = 0.0
        for at in range(side, len(symbols) - side):
            around = [*symbols[at - side:at], *symbols[at + 1:at + 1 + side]]
            hidden = np.maximum(offset + sum(embedded[place][symbol] for place, symbol in enumerate(around)), 0)
            groups, logits = np.exp(group_output @ hidden + group_bias), np.exp(output @ hidden + bias)
            chances = [groups[symbol // width] / groups.sum() * logits[symbol] / logits[symbol // width * width:][:width].sum() for symbol in range(len(output))]
            assert sum(chances) == pytest.approx(1, abs=1e-5)
            total += np.log(chances[symbols[at]])
        assert size == len(text) and found == pytest.approx(total, abs=1e-3)
