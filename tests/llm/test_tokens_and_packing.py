"""Token ids, packing and sequence files: exact round trips over odd texts."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationrank.llm import packing, sequence_files
from stationrank.llm.storage import new_folder
from stationrank.llm.token_ids import TextEncoder, text_encoder, tokenizer_path
from tests.llm.rows import ODD, documents, prose

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=150, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sa1.É\x01"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_pieces_give_the_ids_of_the_whole_text(name, text):
    encoder = text_encoder(tokenizer_path(name))
    assert encoder.encode(text) == encoder._whole(text).tobytes()


@pytest.mark.parametrize("name", FILES)
def test_each_part_of_a_text_is_merged_once(name):
    encoder, merged = TextEncoder(tokenizer_path(name)), []
    merge = encoder._merge
    encoder._merge = lambda part: merged.append(part) or merge(part)
    # Words made up for the test, each with different marks around it.
    texts = [f"Größe {mark}étéolan{mark}  Größe\n\nétéolan étéolan" for mark in ".,;!?"]
    assert [encoder.encode(text) for text in texts] == [encoder._whole(text).tobytes() for text in texts]
    assert merged and len(merged) == len(set(merged))


@settings(max_examples=60, deadline=None)
@given(counts=st.dictionaries(st.integers(1, 100), st.integers(1, 40), max_size=30), groups=st.integers(1, 20))
def test_plan_places_each_piece_once(counts, groups):
    plan = packing.plan_sequences(counts, 100, groups)
    placed = Counter()
    for kind in plan:
        assert kind.count > 0 and sum(kind.lengths) + kind.free == 100
        for n in kind.lengths:
            placed[n] += kind.count
    assert placed == Counter(counts)


def test_plan_is_close_to_the_lower_bound():
    counts = {n: 200 + n % 7 for n in range(3, 2049, 5)}
    least = -(-sum(n * c for n, c in counts.items()) // 2048)
    assert sum(k.count for k in packing.plan_sequences(counts)) <= 1.01 * least + 2


def test_packed_documents_are_whole_and_gapless(spark):
    texts = ODD + [prose(i, 30 * i) for i in range(12)] + ["long word " * 3000]
    found = packing.pack_documents(documents(spark, texts), tokenizer_path(FILES[0]), 512).toPandas()
    encoder = text_encoder(tokenizer_path(FILES[0]))
    for doc_id, rows in found.sort_values("piece").groupby("doc_id"):
        ids = np.append(np.frombuffer(encoder.encode(texts[doc_id]), "<u4"), 0).astype("<u4")
        assert rows["start"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist() and rows["length"].sum() == len(ids)
        assert (rows["length"].iloc[1:] == 512).all()
        for r in rows.itertuples():
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    assert found["doc_id"].nunique() == len(texts)
    for _, rows in found.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist() and rows["length"].sum() <= 512


def test_sequence_files_give_back_all_ids_in_order(spark):
    texts = ODD + [prose(i, 900) for i in range(5)]
    folder = new_folder(spark, "test")
    parts = sequence_files.write_sequences(documents(spark, texts).repartition(3), folder, tokenizer_path(FILES[1]), length=64)
    found = sequence_files.read_documents(parts, folder).orderBy("doc_id").collect()
    encoder, start = text_encoder(tokenizer_path(FILES[1])), 0
    for row, text in zip(found, texts, strict=True):
        ids = encoder.encode(text) + b"\1\0\0\0"
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens
    last = parts.orderBy("start").collect()[-1]
    ids, mask = sequence_files.SequencePart(folder, last.part).sequence((last.n_tokens - 1) // 64)
    assert len(ids) == len(mask) == 64 and mask.sum() == (last.n_tokens - 1) % 64 + 1


def test_empty_tables(spark):
    none = documents(spark, [])
    assert packing.pack_documents(none, tokenizer_path(FILES[0])).count() == 0
    assert sequence_files.round_trip(none, tokenizer_path(FILES[1])).count() == 0
