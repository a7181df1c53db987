"""Source mixing, sequence packing and training order: exact counts, round trips and bounds."""

import json
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loupe.llm.mixing import draw_documents, mixed_documents, split_quotas, target_sizes
from loupe.llm.packing import differencing, pack_documents, share_out
from loupe.llm.text_arrays import hash_exact_spans
from loupe.llm.tokens import Encoder, read_vocabulary, shared_encoder, vocabulary_file
from loupe.llm.training_order import order_sequences, ordered_corpus, permute, read_shards, write_shards
from tests.llm.helpers import documents, odd_documents


def test_excess_over_a_limit_is_shared_by_weight():
    # 150 % of 1,110 is 1,665; the sources of 10 and 100 stop at twice their size, the third takes the rest.
    assert target_sizes([10, 100, 1000]) == [20.0, 200.0, 1445.0]
    assert target_sizes([]) == [] and target_sizes([0, 0]) == [0.0, 0.0]


def test_splitting_tree_keeps_quotas_and_evens_shards():
    split = split_quotas([700, 3, 0, 120], 13)
    assert split.sum(axis=0).tolist() == [700, 3, 0, 120]
    assert split.sum(axis=1).max() - split.sum(axis=1).min() <= 1


def test_each_source_is_taken_to_its_target(spark):
    docs = documents(spark)
    rows = draw_documents(docs).collect()
    assert len(rows) == docs.count()
    again = draw_documents(docs.repartition(5)).collect()
    assert sorted(str(row) for row in rows) == sorted(str(row) for row in again)
    taken, largest, targets = defaultdict(int), defaultdict(int), {}
    for row in rows:
        assert len(row["shards"]) <= 2
        taken[row["source"]] += row["size"] * len(row["shards"])
        largest[row["source"]] = max(largest[row["source"]], row["size"])
        targets[row["source"]] = row["target"]
    assert all(abs(taken[source] - target) <= largest[source] for source, target in targets.items())
    sizes = {row[0]: len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in odd_documents() if row[0] not in (None, 7)}
    assert all(row["size"] == sizes[row["doc_id"]] for row in rows if row["doc_id"] in sizes)


def test_the_mix_holds_documents_as_often_as_drawn(spark):
    docs = documents(spark, clashing=True)
    mixed = mixed_documents(spark, docs, "")
    assert mixed.columns == docs.columns
    drawn = draw_documents(docs).selectExpr("sum(size(shards))").first()[0]
    assert mixed.count() == drawn
    assert mixed_documents(spark, documents(spark, []), "").count() == 0


TEXTS = ["", " ", "a b", "It's  two  spaces", "tab\tand\nline ends \r\n here", "no break and　wide spaces", "é à ü ß", "<|endoftext|> is special <|endoftext|>",
         "emoji 😀 here 😀", "x" * 5000, "under_score 12 345,6 !!! ??", None, " lead and trail ", "naïve line"]


def test_ids_equal_those_of_the_tokenizers_library():
    library = Tokenizer.from_file(vocabulary_file())
    texts = TEXTS + [row[1] for row in odd_documents()]
    encoder = Encoder(read_vocabulary(vocabulary_file()))
    for _ in range(2):  # the second time everything is remembered
        for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
            assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_texts_with_equal_hashes_have_their_own_ids():
    """A sequence of two letters in which every half is the other one's opposite has the same polynomial hash as its opposite."""
    one, other = "a", "b"
    for _ in range(12):
        one, other = one + other, other + one
    data = np.frombuffer((one + other).encode(), dtype=np.uint8)
    first, second = hash_exact_spans(data, np.array([0, len(one)]), np.array([len(one), len(data)]))
    assert first == second
    library = Tokenizer.from_file(vocabulary_file())
    encoder = Encoder(read_vocabulary(vocabulary_file()))
    for texts in ([one], ["so " + other, "plain", other], [one, other]):
        for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_vocabularies_of_equal_size_have_their_own_encoders(tmp_path):
    with open(vocabulary_file(), encoding="utf-8") as file:
        changed = json.load(file)
    numbers = changed["model"]["vocab"]
    numbers["a"], numbers["b"] = numbers["b"], numbers["a"]
    (tmp_path / "changed.json").write_text(json.dumps(changed), encoding="utf-8")
    one, other = (shared_encoder(read_vocabulary(str(path))) for path in (vocabulary_file(), tmp_path / "changed.json"))
    assert next(one.encode(pa.array(["a"]))).tolist() == next(other.encode(pa.array(["b"]))).tolist() == [numbers["b"]]


def test_short_texts_fill_their_sequences(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'one two three four' AS text").coalesce(1)
    rows = pack_documents(docs, vocabulary_file()).groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert sum(row[1] for row in rows) >= 0.98 * 2048 * len(rows)


def test_differencing_evens_out_windows():
    assert sorted(np.bincount(differencing(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]
    sizes = np.random.default_rng(3).integers(1, 512, 900)
    sums = np.bincount(share_out(sizes, 2048), sizes)
    assert sums.sum() == sizes.sum() and sums.max() <= 2048 and len(sums) <= 1.04 * sizes.sum() / 2048 + 1
    assert differencing(np.array([5]), 1).tolist() == [0]


@pytest.mark.parametrize("length", [2048, 64])
def test_packed_pieces_give_back_every_document(spark, length):
    docs = documents(spark)
    pieces = pack_documents(docs, vocabulary_file(), length).collect()
    sequences = defaultdict(list)
    by_document = defaultdict(list)
    for piece in pieces:
        assert len(piece["ids"]) == 4 * piece["length"] > 0
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
        by_document[piece["doc_id"]].append((piece["start"], np.frombuffer(piece["ids"], "<u4").tolist()))
    for parts in sequences.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= length
    library = Tokenizer.from_file(vocabulary_file())
    once = [row for row in odd_documents() if row[0] not in (None, 5, 7)]
    for doc_id, text, *_ in once:
        joined = [number for _, ids in sorted(by_document[doc_id]) for number in ids]
        assert joined == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    assert pack_documents(documents(spark, []), vocabulary_file()).count() == 0


def test_permutation_reaches_every_slot_once():
    for count in (1, 2, 3, 1000, 4097):
        assert sorted(permute(np.arange(count), count).tolist()) == list(range(count))
    assert permute(np.arange(1000), 1000).tolist() != permute(np.arange(1000), 1000, key=3).tolist()


def test_shards_hold_the_stream_at_fixed_places(spark, tmp_path):
    """However the files are split, every slot holds the same part of the stream of all ids."""
    documents(spark).repartition(3).write.option("parquet.block.size", 4096).parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    rows = docs.select("text", "_metadata.file_path", "_metadata.row_index").orderBy("file_path", "row_index").collect()
    library = Tokenizer.from_file(vocabulary_file())
    stream = [number for row in rows for number in [*library.encode(row["text"] or "", add_special_tokens=False).ids, 1]]
    stream = np.array([*stream, *[1] * (-len(stream) % 50)], dtype="<u2").reshape(-1, 50)
    expected = {int(slot): ids.tobytes() for slot, ids in zip(permute(np.arange(len(stream)), len(stream)), stream, strict=True)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for number, size in enumerate(("128m", "5k", "20k")):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        path = str(tmp_path / f"shards-{number}")
        write_shards(order_sequences(spark.read.parquet(str(tmp_path / "docs")), vocabulary_file(), length=50), path, shard_records=100)
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert {row["slot"]: bytes(row["ids"]) for row in read_shards(spark, path, 100, 0, 100).collect()} == expected
    resumed = read_shards(spark, path, 100, 150, 100).collect()
    assert {row["slot"] for row in resumed} == set(range(150, len(expected)))
    shard = next(name for name in os.listdir(f"{path}/shard=1") if name.startswith("part"))
    with open(f"{path}/shard=1/{shard}", "rb") as file:
        file.seek(7 * 101)
        assert file.read(100) == expected[107]


def test_no_documents_give_no_shards(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert ordered_corpus(spark, str(tmp_path)).count() == 0
