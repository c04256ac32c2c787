"""Tests for token pieces against the reference tokenizer, and for sequence packing validity and efficiency."""

import math
import os
import random
import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.support import create_df, collect_dicts, collect_tuples
from tonewatch.llm import jobs, tokenizing
from tonewatch.llm.bin_genetics import Island
from tonewatch.llm.packing import Packer, assemble_sequences


def get_tokenizer_path(filename: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def count_sequences(pieces: list[dict], capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def generate_triplet_sizes(n_bins: int) -> list[int]:
    """Generate item sizes in triplets that sum to 1000, a hard case for best-fit decreasing."""
    rng = random.Random(12)
    pairs = [(rng.randint(380, 490), rng.randint(251, 259)) for _ in range(n_bins)]
    return [
        size for large, small in pairs for size in (large, small, 1000 - large - small)
    ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_packed_token_ids_match_reference_tokenizer(spark, name, monkeypatch):
    rng = random.Random(13)
    # Deliberately garbled synthetic text.
    fragments = [
        *"    \n\n\t\r\xa0\x85\x1c\N{EM SPACE}",
        *"as'.,!7éß语𠀀_",
        "'re",
        "the",
        "<|endoftext|>",
        "<|",
        "text|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)
    ] + corpus.EDGE_CASE_TEXTS
    monkeypatch.setattr(tokenizing, "BYTES_PER_BLOCK", 5000)
    docs = corpus.with_conflicting_columns(corpus.documents(spark, enumerate(texts)))
    packed_df = Packer(capacity=32).pack(
        tokenizing.tokenize_into_pieces(docs, get_tokenizer_path(name), 32, end_id=7)
    )

    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    ids_by_doc = defaultdict(list)
    for row in collect_dicts(packed_df.orderBy("piece")):
        assert row["start"] == len(ids_by_doc[row["doc_id"]]) and (
            row["length"] == 32 or row["piece"] == 0
        )
        ids_by_doc[row["doc_id"]] += sequences[row["sequence_id"]][row["offset"] :][
            : row["length"]
        ].tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert ids_by_doc == {
        doc_id: [*encoding.ids, 7] for doc_id, encoding in enumerate(encodings)
    }


def test_job_packs_sample_documents_near_optimally(spark, plain_tables):
    pieces = collect_dicts(jobs.pack_documents(spark, plain_tables.folder))
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    ids_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"]).ids, 0]
        for row in plain_tables.rows("documents")
    }
    for piece in pieces:
        expected_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4"))
    n_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece["length"] for piece in pieces) == n_tokens
    assert count_sequences(pieces, 2048) <= math.ceil(n_tokens / 2048) + 1


def test_sharded_genetic_packing_beats_best_fit_and_is_deterministic(spark):
    pieces_df = create_df(
        spark,
        "doc_id int, piece int, length int",
        [(None, 0, size) for size in generate_triplet_sizes(200)],
    )
    packer = Packer(capacity=1000, shard_size=300)
    packed_df = packer.pack(corpus.with_conflicting_columns(pieces_df))
    greedy_df = replace(packer, islands=1, population=1, epochs=1, generations=0).pack(
        pieces_df
    )
    assert packed_df.count() == 600
    assert count_sequences(collect_dicts(packed_df), 1000) < 0.95 * count_sequences(
        collect_dicts(greedy_df), 1000
    )
    assert collect_tuples(packer.pack(pieces_df.repartition(5))) == collect_tuples(
        packed_df.select(*greedy_df.columns)
    )


def test_evolution_eliminates_most_excess_sequences_on_hard_shard(spark):
    rng = random.Random(14)
    lengths = [rng.randint(400, 1100) for _ in range(8192)]
    pieces_df = create_df(
        spark,
        "doc_id int, piece int, length int",
        [(n, 0, length) for n, length in enumerate(lengths)],
    )
    n_evolved, n_initial = (
        count_sequences(collect_dicts(packer.pack(pieces_df)), 2048)
        for packer in (Packer(), Packer(generations=0))
    )
    lower_bound = math.ceil(sum(lengths) / 2048)
    assert n_evolved - lower_bound < (n_initial - lower_bound) / 5


def fewest_bins(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count using a bitmask DP that minimizes (bin count, last bin load) per subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        candidates = (
            (*best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in candidates
            )
        )
    return best[-1][0]


def test_evolution_finds_optimum_missed_by_initial_population_on_small_inputs():
    rng = random.Random(15)
    packer = Packer()
    n_missed = 0
    for _ in range(200):
        sizes = [rng.randint(15, 60) for _ in range(11)]
        islands = [Island(sizes, 100, str(i)) for i in range(packer.islands)]
        initial_populations = [island.founders(packer.population) for island in islands]
        evolved = [
            island.evolve(population, packer.population, packer.generations)[0]
            for island, population in zip(islands, initial_populations)
        ]
        optimum = fewest_bins(sizes, 100)
        assert min(packing.max() + 1 for packing in evolved) == optimum
        n_missed += (
            min(
                packing.max() + 1
                for population in initial_populations
                for packing in population
            )
            > optimum
        )
    assert n_missed


def test_duplicate_pieces_are_packed_into_different_sequences(spark):
    pieces_df = create_df(
        spark,
        "doc_id int, piece int, length int",
        [(n, 0, 5 + n % 9) for n in range(60)] * 2,
    )
    assert (
        Packer(capacity=40, copies_apart=2)
        .pack(pieces_df)
        .select("doc_id", "sequence_id")
        .distinct()
        .count()
        == 120
    )


def test_evolution_improves_on_initial_packing():
    sizes = generate_triplet_sizes(40)
    island = Island(sizes, 1000, "seed")
    [initial] = island.founders(1)
    best = island.evolve([initial], size=4, generations=200)[0]
    assert (
        island.cost(best)[0] < island.cost(initial)[0]
        and np.bincount(best, sizes).max() <= 1000
    )


def test_crossover_inherits_whole_donor_bins_and_preserves_all_items():
    island = Island([6, 5, 5, 4], 10, "seed")
    child = island.crossover(host=np.array([0, 1, 2, 2]), donor=np.array([0, 1, 1, 0]))
    assert child[0] == child[3] != child[1] == child[2]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        Packer(capacity=10).pack(
            create_df(spark, "doc_id int, piece int, length int", [(1, 0, length)])
        )
