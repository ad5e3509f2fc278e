"""Near-duplicate grouping using an exact Jaccard join on parity sketches of word shingles.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. A document with more unique segments than its allowed mismatches cannot have a match. This
   prunes most documents.
3. The rest are joined on their rarest shared segments. By the pigeonhole principle, every similar
   pair shares one. Candidates are grouped by a hub document, so pairs are never materialised.
4. Each hub's neighbourhood is verified in tiles of bounded size: first by Hamming distance, then
   exactly. A tile returns only enough links to connect its groups.

The cost is linear in the size of a near-duplicate group. It is quadratic only among candidates
that share a hub without joining its group, and even then it is distributed across many tiles.
``link_counts`` uses the same neighbourhoods to count each document's links.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm import tiles
from tillhouse.llm.arrays import to_binary
from tillhouse.llm.link_counts import count_linked_documents
from tillhouse.llm.parity import (
    Sets,
    SimilarityConfig,
    merge_linked_groups,
    compute_segment_keys,
)
from tillhouse.llm.tasks import filter_by_keys, map_blocks, map_groups, select_doc_texts
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookups
from tillhouse.sources.scratch import staged


def similarity_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Words are split on ASCII whitespace, and A to Z are lowercased. The similarity threshold is
    inclusive. Null texts and texts without words have no links. Rows without a ``doc_id`` have no
    links and a null component. Each input row produces one output row, and rows with the same id
    are treated as one document. Other columns are ignored.
    """
    summaries, sets, members = _find_candidates(docs, similarity)
    grouped = _with_components(summaries, sets, members, similarity)
    return grouped.select("doc_id", "n_shingles", "component_id")


def similarity_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``similarity_groups`` rows plus ``n_links``, the number of other matching docs.

    The count is exact and includes exact duplicates. It is 0 for null texts, texts without words
    and rows without a ``doc_id``. Repeated rows count once. Duplicates and close variants are
    counted by aggregation. More distant variants of a text are compared pairwise in tiles, so
    prefer ``similarity_groups`` when only the groups are needed.
    """
    summaries, sets, members = _find_candidates(docs, similarity)
    count = summaries.count()
    by_canonical_id = summaries.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "original"
    )
    copy_counts = staged(
        by_canonical_id.agg(F.count_distinct("doc_id")).toDF("doc_id", "copies"),
        about=count,
    )
    linked = count_linked_documents(
        members, staged(sets.join(copy_counts, "doc_id")), similarity
    )
    link_counts = copy_counts.join(linked, "doc_id", "left").selectExpr(
        "doc_id AS original", "copies - 1 + nvl(linked, 0) AS n_links"
    )
    grouped = _with_components(summaries, sets, members, similarity)
    return join_lookups(
        grouped, {"original": staged(link_counts.filter("n_links > 0"), about=count)}
    ).select(
        "doc_id", "n_shingles", "component_id", F.zeroifnull("n_links").alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep each group's row with the smallest ``doc_id`` unchanged, deduplicating repeated rows."""
    groups = staged(similarity_groups(docs, similarity))
    deduplicated = filter_by_keys(
        docs, groups.filter("component_id < doc_id").select("doc_id"), "anti"
    )
    if not groups.groupBy("doc_id").count().filter("count > 1").isEmpty():
        deduplicated = deduplicated.dropDuplicates(["doc_id", "text"])
    return deduplicated.to(docs.schema)


def _find_candidates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row summaries, candidate shingle sets and their neighbourhoods."""
    texts = select_doc_texts(docs)
    summaries = _with_canonical_ids(staged(_summarize_shingle_sets(texts, similarity)))
    candidate_ids = staged(
        _filter_candidate_documents(texts, summaries, similarity),
        about=summaries.count(),
    )
    candidate_texts = filter_by_keys(texts, candidate_ids, "semi").dropDuplicates(
        ["doc_id"]
    )
    sets = staged(_build_shingle_sets(candidate_texts, similarity))
    members = _neighbourhoods(_select_probe_segments(sets, similarity)).join(
        sets.drop("shingles"), "doc_id"
    )
    return summaries, sets, staged(members, about=sets.count())


def _with_components(
    summaries: DataFrame,
    sets: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    count = sets.count()
    components = connected_components(
        _find_links(members, sets, similarity, count), about=count
    )
    min_ids = staged(
        components.groupBy("component").agg(F.min("vertex").alias("smallest")), count
    )
    groups = join_lookups(components, {"component": min_ids}).selectExpr(
        "vertex AS original", "smallest"
    )
    component_id = F.coalesce("smallest", "original")
    return join_lookups(summaries, {"original": groups}).withColumn(
        "component_id", component_id
    )


def _summarize_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each set's size, fingerprint and slack in its even and odd band (-1 if absent)."""

    def summarize_block(block: pa.RecordBatch) -> dict:
        sets = similarity.shingle(block["text"])
        entries = similarity.entries(sets.sizes)
        slack = np.full((2, len(block)), -1)
        slack[entries.bands & 1, entries.texts] = entries.slack
        return {
            "doc_id": block["doc_id"],
            "n_shingles": sets.sizes,
            "fingerprint": [xxh3_128_digest(sets.of(i)) for i in range(len(block))],
            "even_slack": slack[0],
            "odd_slack": slack[1],
        }

    schema = "doc_id long, n_shingles long, fingerprint binary, even_slack long, odd_slack long"
    return map_blocks(texts, summarize_block, schema)


def _with_canonical_ids(summaries: DataFrame) -> DataFrame:
    """Add ``original``, the smallest ``doc_id`` with the same shingle set."""
    count = summaries.count()
    duplicate_groups = staged(
        summaries.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last"),
        about=count,
    )
    canonical_id = F.when(F.col("first") < F.col("doc_id"), F.col("first")).otherwise(
        F.col("doc_id")
    )
    labelled = join_lookups(summaries, {"fingerprint": duplicate_groups}).withColumn(
        "original", canonical_id
    )
    return staged(labelled.drop("fingerprint", "first", "last"), about=count)


def _filter_candidate_documents(
    texts: DataFrame, summaries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of canonical documents with enough shared segments to possibly match."""

    def extract_segment_keys(block: pa.RecordBatch) -> dict:
        columns = _build_segment_rows(
            block["doc_id"], similarity.shingle(block["text"]), similarity
        )
        return {"doc_id": columns["doc_id"], "key": columns["key"]}

    unique_segment_counts = (
        map_blocks(texts, extract_segment_keys, "doc_id long, key long")
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), F.count("doc_id").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(
            F.count_if(~_in_odd_band()).alias("even"),
            F.count_if(_in_odd_band()).alias("odd"),
        )
    )
    canonical_docs = summaries.filter("original = doc_id").join(
        unique_segment_counts, "doc_id", "left"
    )
    within_slack = "nvl(even, 0) <= even_slack OR nvl(odd, 0) <= odd_slack"
    return canonical_docs.filter(within_slack).select("doc_id")


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_block(block: pa.RecordBatch) -> dict:
        sets = similarity.shingle(block["text"])
        return {
            "doc_id": block["doc_id"],
            "size": sets.sizes,
            "shingles": to_binary(*sets),
        }

    return map_blocks(texts, shingle_block, "doc_id long, size long, shingles binary")


def _build_segment_rows(
    doc_ids: pa.Array, sets: Sets, similarity: SimilarityConfig
) -> dict:
    """Build one row per segment. ``spare`` is how many of an entry's segments the join can skip."""
    entries = similarity.entries(sets.sizes)
    return {
        "doc_id": doc_ids.take(np.repeat(entries.texts, entries.segments)),
        "key": compute_segment_keys(sets, entries),
        "spare": np.repeat(entries.segments - entries.slack - 1, entries.segments),
    }


def _select_probe_segments(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select each set's shared segments except the most frequent, with their count as ``weight``.

    All sets drop segments in the same order, so a similar pair still has one in common.
    """

    def extract_segments(block: pa.RecordBatch) -> dict:
        return _build_segment_rows(
            block["doc_id"], Sets.stored_in(block["shingles"]), similarity
        )

    segments = staged(
        map_blocks(
            sets, extract_segments, "doc_id long, key long, spare long", "shingles"
        )
    )
    count = segments.count()
    shared_keys = staged(
        segments.groupBy("key").count().filter("count > 1"), about=count // 2
    )
    entry_window = Window.partitionBy("doc_id", "odd")
    return staged(
        join_lookups(segments, {"key": shared_keys}, "inner")
        .withColumn("odd", _in_odd_band())
        .withColumn(
            "place", F.row_number().over(entry_window.orderBy(F.desc("count"), "key"))
        )
        .filter("place > spare")
        .select("doc_id", "key", F.count("*").over(entry_window).alias("weight")),
        about=count,
    )


def _neighbourhoods(probes: DataFrame) -> DataFrame:
    """Return ``hub`` and ``doc_id`` pairs such that all sets sharing a probe key share a hub.

    A key's leader is its document with the most shared probes, which is likely the source of the
    others. A leader's followers are reassigned to its own best leader to limit the hubs per set.
    """
    count = probes.count()
    leaders = staged(
        probes.groupBy("key")
        .agg(
            F.max(F.struct("weight", "doc_id")).alias("best"),
            F.count("*").alias("holders"),
        )
        .filter("holders > 1")
        .selectExpr("key", "best.weight", "best.doc_id AS leader"),
        about=count // 2,
    )
    followers = join_lookups(probes.drop("weight"), {"key": leaders}, "inner")
    followers = staged(followers.drop("key").distinct(), about=count)
    hubs = followers.groupBy("doc_id").agg(
        F.max_by("leader", F.struct("weight", "leader"))
    )
    members = join_lookups(followers, {"leader": hubs.toDF("leader", "hub")}, "inner")
    return members.filter("doc_id <> hub").select("hub", "doc_id").distinct()


def _find_links(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, count: int
) -> DataFrame:
    """Return enough within-group edges among the ``count`` sets to connect each group."""
    hubs = staged(tiles.count_blocks_per_hub(members), about=count)

    # Verify each block together with its hub first, since most members join the hub's group.
    hub_tiles = tiles.build_hub_tiles(members, hubs).withColumn("root", F.col("doc_id"))
    block_links = staged(_verify_tiles(hub_tiles, sets, similarity), about=count)
    cross_block_tiles = (
        tiles.crossing(
            block_links, F.col("root") != F.col("hub"), hubs.filter("blocks > 1")
        )
        .filter("doc_id <> hub")  # The hub has already been compared with every member.
        .select("hub", "tile", "doc_id", "root")
    )
    return block_links.union(_verify_tiles(cross_block_tiles, sets, similarity)).select(
        "doc_id", "root"
    )


def _verify_tiles(
    tile_rows: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a common ``root`` to all rows that are connected within a tile."""

    def verify_tile(tile: pa.Table) -> dict:
        # Sort the hub's group first, so that most members join it after one comparison.
        hub = tile["hub"][0].as_py()
        tile = tile.take(np.argsort(tile["root"].to_numpy() != hub))
        shingles = Sets.stored_in(tile["shingles"])
        roots = merge_linked_groups(shingles, tile["root"].to_numpy(), similarity)
        # A merge can relabel that group. Restore the hub's id, which identifies its members.
        if tile["root"][0].as_py() == hub:
            roots[roots == roots[0]] = hub
        return {name: tile[name] for name in ("hub", "tile", "doc_id", "size")} | {
            "root": roots
        }

    schema = "hub long, tile long, doc_id long, size long, root long"
    return map_groups(
        tile_rows.join(sets, "doc_id"), ["hub", "tile"], verify_tile, schema
    )


def _in_odd_band() -> Column:
    return F.col("key").bitwiseAND(1) == 1
