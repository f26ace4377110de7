"""Tests comparing chunking with whole-text tokenization, and packing with exhaustive search."""

from collections import defaultdict
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_pieces,
)
from fleetloom.llm.queries import (
    PACKING_TOKENIZER_FILE,
    packed_pieces,
    read_table,
    resolve_tokenizer_path,
)
from fleetloom.llm.token_pieces import tokenize_into_chunks
from fleetloom.llm.words import TOKEN_IDS_TYPE, TokenCache, Words
from tests.llm.corpus import make_documents, prose, table, with_colliding_columns


def compute_optimal_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate([*loads, 0])
        if load + first <= capacity
    }
    return min(
        compute_optimal_bin_count(rest, capacity, candidate) for candidate in candidates
    )


def validate_and_count_sequences(packed_rows: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return their count."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert [0, *accumulate(lengths)][:-1] == list(offsets) and sum(
            lengths
        ) <= capacity
    return len(sequences)


def expected_pieces(docs, tokenizer_file: str, chunk_size: int):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, chunk_index, start, len(ids[start:][:chunk_size]), ids[
                start:
            ][:chunk_size].tobytes()


def test_lower_bound_never_exceeds_optimum_and_is_usually_tight():
    rng, tight_count = Random(7), 0
    for _ in range(300):
        capacity = rng.randint(1, 30)
        lengths = np.array(
            rng.choices(range(capacity + 1), k=rng.randint(0, 7)), np.int64
        )
        optimum = compute_optimal_bin_count(lengths.tolist(), capacity)
        assert (
            bin_count_lower_bound(lengths, capacity)
            <= optimum
            <= len(set(best_fit_decreasing(lengths, capacity)[0]))
        )
        tight_count += bin_count_lower_bound(lengths, capacity) == optimum
    assert tight_count > 290
    assert bin_count_lower_bound(np.full(100, 34), 100) == 50


def test_best_fit_picks_bin_with_least_remaining_capacity():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 12, 10, 9]), 20)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [19, 0, 0, 10])


def test_exchange_rounds_reduce_reported_optimality_gap(spark):
    lengths = np.random.default_rng(5).integers(20, 60, 600)
    chunks_df = spark.createDataFrame(zip(lengths.tolist()), "length int")
    baseline, repacked = (
        pack_pieces(chunks_df, 100, 40, rounds).collect() for rounds in (0, None)
    )
    assert (
        repacked[0].fewest_sequences == bin_count_lower_bound(lengths, 100)
        and repacked[0].gap < baseline[0].gap
    )
    assert (
        len({row.sequence_id for row in repacked})
        == repacked[0].fewest_sequences + repacked[0].gap
    )


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    rng = Random(8)
    chunks_df = table(
        spark, [(n, rng.randint(15, 70)) for n in range(1500)], "n int, length long"
    )
    baseline, repacked = (
        pack_pieces(chunks_df, 100, 60, rounds).collect() for rounds in (0, 3)
    )
    assert sorted(row.n for row in repacked) == list(range(1500))
    assert validate_and_count_sequences(repacked, 100) < validate_and_count_sequences(
        baseline, 100
    )


def test_packs_edge_case_lengths_and_rejects_out_of_range_lengths(spark):
    def make_lengths_df(*lengths):
        return with_colliding_columns(table(spark, zip(lengths), "length long"))

    packed_rows = pack_pieces(make_lengths_df(None, 0, 5, 5, 5, 10), 10).collect()
    assert (
        len(packed_rows) == 6
        and validate_and_count_sequences(packed_rows, 10) == 3
        and packed_rows[0].item == "mine"
    )
    assert pack_pieces(make_lengths_df(), 10).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_lengths_df(-1, 11), 10)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunks_match_whole_text_tokenization(spark, name):
    rng = Random(9)
    fragments = [*"aB1'. \n\t\x0b\x1c\x85\xa0\u0301\0Σİ語😀", "'s", "<|endoftext|>"]
    texts = [None, "", "a " * 63, "a " * 64, prose(rng, 20_000), "x" * 30_000]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    docs = [*enumerate(texts), (None, "nameless"), (1, "")]
    chunks_df = tokenize_into_chunks(
        with_colliding_columns(make_documents(spark, docs)),
        resolve_tokenizer_path(name),
        64,
        0,
    )
    expected = sorted(expected_pieces(docs, name, 64), key=repr)
    assert sorted(map(tuple, chunks_df.collect()), key=repr) == expected


def test_assembled_sequences_contain_chunks_at_their_offsets(spark):
    docs_df = make_documents(spark, [(n, prose(Random(n), 3 * n)) for n in range(20)])
    packed_df = pack_pieces(
        tokenize_into_chunks(
            docs_df, resolve_tokenizer_path(PACKING_TOKENIZER_FILE), 64, 0
        ),
        64,
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]
            == row.token_ids
        )


def test_token_cache_encodes_correctly_after_eviction():
    cache = TokenCache(
        lambda words: pa.array([list(word.encode()) for word in words], TOKEN_IDS_TYPE),
        500,
    )
    for seed in range(30):
        words = prose(Random(seed), 50).split()
        [ids] = cache.encode(Words.of(pa.array([words]))).to_pylist()
        assert bytes(ids).decode() == "".join(words)


def test_sample_corpus_packing_is_near_optimal(spark, sample_data):
    corpus_dir = f"{sample_data}/sf0.01"
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    packed_rows = packed_pieces(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*metadata, crc32(ids))
        for *metadata, ids in expected_pieces(docs, PACKING_TOKENIZER_FILE, 2048)
    )
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        < sum(row.length for row in packed_rows) / 2048 + 2
    )
