import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.llm.plain import brute_force_groups, brute_force_join, shingles
from tests.support import collect_rows
from tillhouse.llm import near_duplicates, parity, tiles
from tillhouse.llm.parity import SimilarityConfig


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words) + 1)
        words[i : i + rng.randrange(2)] = [f"x{rng.randrange(30)}"] * rng.randrange(2)
    return " ".join(words)


def generate_near_duplicate_groups():
    """Generate near-duplicates with many pairs on either side of the similarity threshold.

    Includes chain- and star-shaped similarity graphs and texts with shared boilerplate.
    """
    rng, texts = random.Random(3), []
    for length in (3, 9, 14, 25, 40, 70, 120, 400):
        variants = [generate_text(length, length)]
        for _ in range(30):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, 1 + length // 60)
            )
        texts += variants
    texts += [
        apply_random_edits(generate_text("star", 130), rng, rng.randrange(8))
        for _ in range(250)
    ]
    texts += [
        f"{generate_text('header', 45)} {generate_text(i, i % 12)}" for i in range(100)
    ]
    texts += [
        " ".join(generate_text("window", 500).split()[i : i + 80])
        for i in range(0, 400, 6)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(4, 85), SimilarityConfig(2, 50)]
)
def test_groups_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(tiles, "TILE_TEXTS", 25)
    rows = generate_near_duplicate_groups()
    result = near_duplicates.similarity_groups(documents(spark, rows), similarity)
    assert Counter(collect_rows(result)) == brute_force_groups(rows, similarity)


def test_groups_transitive_matches_across_hub_blocks(spark, monkeypatch):
    def make_variant(chain, steps):
        """Replace 4 of 40 words per step, so only adjacent variants in a chain match."""
        return " ".join(
            f"c{chain}w{i}" if i < 4 * steps else f"w{i}" for i in range(40)
        )

    block_assignments = collect_rows(
        spark.range(1, 300).selectExpr("id", "pmod(xxhash64(id), 2)")
    )
    ids_by_block = [
        [doc_id for doc_id, block in block_assignments if block == block_id]
        for block_id in (0, 1)
    ]
    rows = [(0, make_variant(0, 0))]
    similarity = SimilarityConfig(1, 80)
    for chain in range(40):
        start_block = ids_by_block[chain % 2]
        end_block = ids_by_block[1 - chain % 2]
        for steps, block in enumerate([start_block, start_block, end_block], 1):
            rows.append((block.pop(), make_variant(chain, steps)))
    docs = documents(spark, sorted(rows))
    members = docs.filter("doc_id > 0").selectExpr("0L AS hub", "doc_id")
    assert collect_rows(
        tiles.count_blocks_per_hub(members.selectExpr("*", "40 AS size"))
    ) == [(0, 2)]
    monkeypatch.setattr(near_duplicates, "_neighbourhoods", lambda probes: members)
    result = near_duplicates.similarity_groups(docs, similarity)
    assert Counter(collect_rows(result)) == brute_force_groups(rows, similarity)


def test_tiles_cover_all_outer_pairs_without_inner_members(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_TEXTS", 4)
    members = spark.range(12).selectExpr("99L AS hub", "id AS doc_id", "1L AS size")
    tiled = tiles.crossing(
        members, F.col("doc_id") >= 0, members.select("hub").distinct()
    )
    ids_by_tile = collect_rows(tiled.groupBy("tile").agg(F.collect_list("doc_id")))
    covered_pairs = {
        pair for _, ids in ids_by_tile for pair in combinations(sorted(ids), 2)
    }
    assert covered_pairs == set(combinations(range(12), 2))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(2, 50)]
)
def test_link_counts_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(tiles, "TILE_TEXTS", 25)
    rows = generate_near_duplicate_groups()
    rows += enumerate(
        (text for _, text in random.Random(1).choices(rows, k=200)), len(rows)
    )
    result = near_duplicates.similarity_join(documents(spark, rows), similarity)
    assert Counter(collect_rows(result)) == brute_force_join(rows, similarity)


def test_link_counts_for_edge_case_rows(spark, no_broadcast):
    rows = make_edge_case_rows(long_words=60_000)
    rows += [
        (2000 + i, text and text.upper() + " more") for i, (_, text) in enumerate(rows)
    ]
    rows += [(count, " ".join(map(str, range(count)))) for count in (24, 20, 19)]
    result = near_duplicates.similarity_join(
        documents(spark, rows, ["copies", "n_links", "hub"])
    )
    assert Counter(collect_rows(result)) == brute_force_join(rows, SimilarityConfig())


def test_counts_close_variants_without_pairwise_comparison(spark, monkeypatch):
    base_text = generate_text("base", 200)
    tiled_dfs = []
    original_crossing = tiles.crossing

    def spy_crossing(*args):
        tiled_dfs.append(original_crossing(*args))
        return tiled_dfs[-1]

    monkeypatch.setattr(tiles, "crossing", spy_crossing)
    rows = [(i, f"{base_text} {i}" if i % 3 else base_text) for i in range(6000)]
    result = near_duplicates.similarity_join(documents(spark, rows))
    assert Counter(collect_rows(result, "n_links")) == {(5999,): 6000}
    assert [df.count() for df in tiled_dfs] == [0, 0]


def test_groups_edge_case_rows_and_pairs_at_threshold(spark, no_broadcast):
    rows = make_edge_case_rows(long_words=60_000)
    rows += [
        (2000 + i, text and text.upper() + " more") for i, (_, text) in enumerate(rows)
    ]
    for i, (prefix, count) in enumerate([("a", 24), ("a", 20), ("b", 24), ("b", 19)]):
        rows.append((i, " ".join(f"{prefix}{number}" for number in range(count))))
    docs = documents(spark, rows, ["key", "size", "component_id"])
    result = Counter(collect_rows(near_duplicates.similarity_groups(docs)))
    assert result == brute_force_groups(rows, SimilarityConfig())
    assert (1, 16, 0) in result and (3, 15, 3) in result


def test_large_group_produces_fewer_links_than_documents(spark, monkeypatch):
    base_text = generate_text("base", 200)
    link_counts = []
    original_components = near_duplicates.connected_components

    def spy_components(links, about):
        link_counts.append(links.count())
        return original_components(links, about)

    monkeypatch.setattr(near_duplicates, "connected_components", spy_components)
    rows = [(i, f"{base_text} {i}" if i % 3 else base_text) for i in range(6000)]
    result = near_duplicates.similarity_groups(documents(spark, rows))
    assert Counter(collect_rows(result, "component_id")) == {(0,): 6000}
    assert link_counts[0] < 6000


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (3, text + " more"),
        (9, text),
        (7, other_text),
        (7, other_text),
        (1, None),
        (2, None),
    ]
    docs = documents(spark, [*rows, (None, text)], ["component_id"])
    docs = docs.select("text", "doc_id", "component_id")
    deduplicated = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(collect_rows(deduplicated, "doc_id")) == Counter(
        [(1,), (2,), (3,), (7,), (None,)]
    )


def test_handles_empty_input(spark):
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).count() == 0
    assert near_duplicates.similarity_join(documents(spark, [])).count() == 0


def test_sketch_distance_never_exceeds_symmetric_difference():
    texts = [text for _, text in generate_near_duplicate_groups()[:150] if text]
    shingle_sets = SimilarityConfig().shingle(pa.array(texts))
    sketches = parity.folded(shingle_sets)
    entries = SimilarityConfig().entries(shingle_sets.sizes)
    keys = np.split(
        parity.compute_segment_keys(shingle_sets, entries),
        np.cumsum(entries.segments)[:-1],
    )
    reference_sets = [shingles(text, 5) for text in texts]
    for left, right in combinations(range(len(keys)), 2):
        left_doc, right_doc = entries.texts[[left, right]]
        difference = len(reference_sets[left_doc] ^ reference_sets[right_doc])
        assert (
            np.bitwise_count(sketches[left_doc] ^ sketches[right_doc]).sum()
            <= difference
        )
        if entries.bands[left] == entries.bands[right]:
            assert (keys[left] != keys[right]).sum() <= difference
