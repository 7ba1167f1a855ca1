"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one set. A set's exclusive shingles, which occur in no other set, bound the
   size of its matches and show that most sets have none. A sample of all shingles is enough to filter those out; the
   remaining sets are recounted in full.
2. The remaining sets are indexed and probed by the signatures of :mod:`pestle.llm.pigeonhole`.
3. Bitmap sketches prune dissimilar candidates. The rest are verified on their words rather than on hashes.

Connected components are computed without enumerating all pairs. Each posting list has up to two pivots, and each set
is first compared with the few pivots that represent most of its candidates. This connects a large cluster of
near-duplicates in linear work. Cross-component candidates are then checked too, so no edge between components is
missed. A set with candidates in a larger component is compared with that component's centre first, which either
matches or bounds the overlap with every member and prunes most of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    min_by,
    row_number,
    sha2,
    unhex,
    when,
    xxhash64,
)

from pestle.llm.components import find_connected_components
from pestle.llm.parity_sketch import symmetric_difference_lower_bound, build_sketches
from pestle.llm.pigeonhole import PigeonholeScheme
from pestle.llm.shingles import count_exclusive_shingles, shingle_hashes, shingle_set
from pestle.llm.steps import (
    join_lookup,
    deduplicate_by_group,
    select_most_frequent,
    store,
    materialize_with_row_ids,
    materialize_with_cleanup,
    prepare_join_keys,
)
from pestle.llm.texts import map_chunks, map_texts, row_key, sanitized_text
from pestle.operators.joins import Lookup, skew_join, semi_join, look_up, union_by_name

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
# The prefilter samples this multiple of the fraction of exclusive shingles needed to prune a set.
PREFILTER_MARGIN = 1.6
# Probe allocation uses the actual lengths of this many of the longest posting lists. All others are assumed short.
MAX_COSTED_POSTING_LISTS = 500_000
PIVOTS_PER_SET = 3
# Up to this component size, comparing the sketches of all members is cheaper than comparing the centre's text.
SMALL_COMPONENT_SIZE = 16
# Sentinel signature whose posting list is an entire component.
ALL_MEMBERS = 0
# The high bits of a set ID hold its exclusive shingle count, so the lowest ID in a component (its centre) is the most
# likely to be the original that the others were copied from.
CENTRALITY_ORDERED_ID_SQL = "shiftleft(least(private, 255), 55) + set AS set"


@dataclass(frozen=True)
class _JoinIndex:
    """The materialized tables of one join.

    ``rows`` holds every input row with its text's ``digest``. ``sets`` holds the texts that may have a match, with
    their ``size``, ``sketch``, exclusive shingle count (``private``) and maximum match size (``largest``). ``entries``
    is the inverted index from signatures to sets. ``hits`` holds the probes that find another set, with the posting
    list's ``length`` and ``pivots``.
    """

    rows: DataFrame
    sets: DataFrame
    entries: DataFrame
    hits: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Match texts whose sets of ``width``-word shingles satisfy 100 * intersection >= ``percent`` * union."""

    width: int = SHINGLE_WORDS
    percent: int = MIN_SIMILARITY_PERCENT

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be 1 to 100 percent"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its connected component.

        A null or blank text has no shingles and matches nothing, including other blank texts. Duplicate rows get the
        same result. ``component_id`` is null only if all IDs in the component are null. Rows with the same ID may
        belong to different components, so the ``component`` key and ``row_key`` are also returned. Long texts are not
        truncated. Other columns are ignored, and empty input gives an empty result.
        """
        members = materialize_with_cleanup(self._members, docs)
        component_ids = members.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        labelled = join_lookup(
            members, component_ids, "component", spread_by=["row_key"]
        )
        return labelled.select(
            "doc_id",
            col("size").alias("n_shingles"),
            "component_id",
            "component",
            "row_key",
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Remove near-duplicates, keeping exactly one unmodified row per component: the one with the smallest ID."""
        return deduplicate_by_group(docs, self.components(docs), "component")

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct texts, and the mapping from rows to texts.

        Pairs have ``digest``, ``other_digest``, ``intersection`` and ``union``; rows have ``doc_id`` and ``digest``.
        A cluster of n near-duplicates has up to n * (n - 1) / 2 pairs, so prefer :meth:`components` for deduplication.
        """
        index = self._index(docs)
        other_entries = _rename_as_other(index.entries, "signature")
        candidates = skew_join(
            index.hits.select("signature", "set"), other_entries, "signature"
        )
        verified = self._verify(candidates, index.sets)
        return verified.select(
            "digest", "other_digest", "intersection", "union"
        ), index.rows.select("doc_id", "digest")

    def _members(self, docs: DataFrame) -> DataFrame:
        index = self._index(docs)
        initial_components = find_connected_components(
            self._verify(_select_top_pivots(index.hits), index.sets).select(
                "set", "other"
            )
        )
        centre_roots = find_connected_components(
            _contract_edges(
                self._bridges(index, initial_components), initial_components
            )
        ).toDF("centre", "root")

        with_centres = _with_component_centres(
            index.sets.select("set", "digest"), initial_components
        )
        final_centre = coalesce("root", "centre").alias("centre")
        digest_centres = join_lookup(
            with_centres, centre_roots, "centre", spread_by=["set"]
        ).select("digest", final_centre)
        centre_or_digest = coalesce(
            col("centre").cast("string").cast("binary"), "digest"
        )
        component = (
            when(col("size") > 0, centre_or_digest)
            .otherwise(col("row_key"))
            .alias("component")
        )
        labelled = join_lookup(
            index.rows, digest_centres, "digest", spread_by=["row_key"]
        )
        return labelled.select("doc_id", "row_key", "size", component)

    def _largest_partner(self) -> Column:
        """Return the maximum size of a matching set, given a set's ``size`` and exclusive shingle count (``private``)."""
        return expr(
            f"(size - private) * {100 + self.percent} DIV {self.percent} - size"
        )

    def _may_link(self) -> Column:
        return (col("size") > 0) & (
            100 * self._largest_partner() >= self.percent * col("size")
        )

    def _screen(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Build the ``rows`` and ``sets`` tables, pruning from ``sets`` the texts that cannot have a match."""
        text = sanitized_text()
        key_columns = (
            row_key(),
            unhex(sha2(text, 256)).alias("digest"),
            xxhash64(text).alias("owner"),
        )
        # Fetch each text by the key of one of its rows, since it may have too many duplicates for a single task.
        fetch_key = xxhash64("owner", "doc_id")
        texts = docs.select("doc_id", *key_columns, text)

        def count_shingles(chunk: pa.RecordBatch) -> list:
            return [np.diff(shingle_hashes(chunk["text"], width)[1])]

        def add_size_and_sketch(chunk: pa.RecordBatch) -> list:
            hashes, offsets = shingle_hashes(chunk["text"], width)
            return [*chunk.columns, np.diff(offsets), build_sketches(hashes, offsets)]

        width = self.width
        rows = store(map_texts(texts, count_shingles, "size long"))
        # The short owner hash keeps the shuffle small. Distinct texts whose hashes collide bypass the prefilter.
        size = F.max("size").alias("size")
        distinct_texts = rows.groupBy("owner", xxhash64("digest").alias("check")).agg(
            size, F.min(fetch_key).alias("ticket")
        )
        sample_fraction = min(PREFILTER_MARGIN * (101 - self.percent) / 100, 1.0)
        counts = union_by_name(
            [
                distinct_texts,
                count_exclusive_shingles(
                    texts, "owner", width, _total_size(rows), sample_fraction
                ),
            ]
        )
        exclusive_count = expr("coalesce(max(private), 0) AS private")
        text_stats = counts.groupBy("owner").agg(
            size, exclusive_count, collect_list("ticket").alias("tickets")
        )
        has_collision = F.size("tickets") > 1
        candidate_keys = store(
            text_stats.where(self._may_link() | has_collision).selectExpr(
                "explode(tickets) AS ticket"
            )
        )

        candidate_texts = texts.withColumn("ticket", fetch_key).join(
            prepare_join_keys(candidate_keys), "ticket", "left_semi"
        )
        schema = "digest binary, text string, size long, sketch array<long>"
        with_ids = materialize_with_row_ids(
            map_chunks(
                candidate_texts.select("digest", "text"), add_size_and_sketch, schema
            ).distinct(),
            "set",
        )
        recounted = with_ids.join(
            count_exclusive_shingles(with_ids, "set", width, _total_size(with_ids)),
            "set",
            "left",
        )
        candidate_sets = recounted.fillna(0, "private").where(self._may_link())
        max_match_size = self._largest_partner().alias("largest")
        sets = candidate_sets.select(
            expr(CENTRALITY_ORDERED_ID_SQL),
            "digest",
            "size",
            "private",
            max_match_size,
            "text",
            "sketch",
        )
        return rows, store(sets)

    def _index(self, docs: DataFrame) -> _JoinIndex:
        rows, sets = self._screen(docs)
        scheme = PigeonholeScheme(self.percent)
        width = self.width

        def build_entries(chunk: pa.RecordBatch) -> list:
            row_indices, signatures = scheme.entries(
                *shingle_hashes(chunk["text"], width)
            )
            return [signatures.view(np.int64), chunk["set"].take(row_indices)]

        def build_probes(chunk: pa.RecordBatch) -> list:
            hashes, offsets = shingle_hashes(chunk["text"], width)
            row_indices, signatures = scheme.probes(
                hashes, offsets, np.asarray(chunk["largest"]), estimate_probe_costs
            )
            return [signatures.view(np.int64), chunk["set"].take(row_indices)]

        def estimate_probe_costs(signatures: np.ndarray) -> np.ndarray:
            list_indices = pc.index_in(
                signatures.view(np.int64), longest_lists["signature"]
            )
            return np.asarray(longest_lists["length"].take(list_indices).fill_null(1))

        entries = store(
            map_chunks(
                sets.select("set", "text"), build_entries, "signature long, set long"
            )
        )
        pivots = array_distinct(
            array(F.min("set"), min_by("set", xxhash64("set")))
        ).alias("pivots")
        list_stats = store(
            entries.groupBy("signature").agg(count("*").alias("length"), pivots)
        )
        longest_lists = select_most_frequent(
            list_stats.where("length > 1").drop("pivots"),
            "length",
            MAX_COSTED_POSTING_LISTS,
        ).toArrow()
        probes = store(
            map_chunks(
                sets.select("set", "largest", "text"),
                build_probes,
                "signature long, set long",
            )
        )
        hits = join_lookup(probes, list_stats, "signature", spread_by=["set"]).where(
            "length > 1 OR pivots[0] != set"
        )
        return _JoinIndex(rows, sets, entries, store(hits))

    def _bridges(self, index: _JoinIndex, components: DataFrame) -> DataFrame:
        """Return edges that connect every two of the current ``components`` that have a match between them.

        The overlap of two sets is at most the smaller of their overlaps with a centre, plus the smaller of their
        ``spare`` counts: the non-exclusive shingles outside the centre.
        """
        with_centres = _with_component_centres(
            index.sets.select("set", "size", "largest"), components
        )
        component_sizes = with_centres.groupBy("centre").agg(count("*").alias("weight"))
        members = store(
            join_lookup(with_centres, component_sizes, "centre", spread_by=["set"])
        )
        postings = store(_get_shared_postings(index, members))
        candidate_components = store(_find_candidate_components(postings))
        is_small = col("weight") <= SMALL_COMPONENT_SIZE
        member_lists = (
            members.where(is_small)
            .groupBy("centre")
            .agg(collect_list("set").alias("others"))
        )
        small_candidates = join_lookup(
            candidate_components.where(is_small),
            member_lists,
            "centre",
            spread_by=["set"],
        )
        large_candidates = candidate_components.where(~is_small).drop("weight")

        target_members = semi_join(
            members, large_candidates.select("centre").distinct(), spread_by=["set"]
        )
        centre_pairs = union_by_name(
            [large_candidates, target_members.select("set", "centre")]
        ).withColumnRenamed("centre", "other")
        compared = self._compare(
            _join_pair_attributes(centre_pairs, index.sets.drop("sketch"))
        )
        overlap_exprs = (
            "intersection AS common",
            "greatest(size - intersection - private, 0) AS spare",
        )
        overlaps = store(
            compared.selectExpr(
                "set", "other AS centre", "size", *overlap_exprs, "links", "signatures"
            )
        )

        sentinel_postings = members.select(
            "set", lit(ALL_MEMBERS).cast("long").alias("signature")
        )
        member_side = sentinel_postings.union(
            postings.select(*sentinel_postings.columns)
        ).join(overlaps.where("signatures IS NULL"), "set")
        probe_side = overlaps.where("NOT links").withColumn(
            "signature", explode("signatures")
        )
        probe_side, member_side = (
            store(side.drop("links", "signatures"))
            for side in (probe_side, member_side)
        )
        pairs = skew_join(
            probe_side,
            _rename_as_other(member_side, "centre", "signature"),
            "centre",
            "signature",
        )
        max_overlap = least("common", "other_common") + least("spare", "other_spare")
        feasible_pairs = pairs.where(
            (100 + self.percent) * max_overlap
            >= self.percent * (col("size") + col("other_size"))
        )
        centre_edges = overlaps.where("links AND signatures IS NOT NULL").selectExpr(
            "set", "centre AS other"
        )
        candidates = feasible_pairs.select("set", "other").union(
            small_candidates.selectExpr("set", "explode(others)")
        )
        return store(
            centre_edges.union(
                self._verify(candidates, index.sets).select("set", "other")
            )
        )

    def _verify(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the distinct candidate pairs that meet the similarity threshold."""
        with_sketches = _join_pair_attributes(
            _distinct_pairs(candidates), sets.select("set", "size", "largest", "sketch")
        )
        min_distance = symmetric_difference_lower_bound(
            col("sketch"), col("other_sketch")
        ).cast("long")
        may_match = min_distance * (100 + self.percent) <= (
            col("size") + col("other_size")
        ) * (100 - self.percent)
        feasible_pairs = with_sketches.where(
            "size <= other_largest AND other_size <= largest"
        ).where(may_match)
        return self._compare(
            _join_pair_attributes(
                store(feasible_pairs.select("set", "other")), sets.drop("sketch")
            )
        ).where("links")

    def _compare(self, pairs: DataFrame) -> DataFrame:
        """Replace each pair's texts with the exact ``intersection`` and ``union`` sizes and a ``links`` match flag."""
        width = self.width
        passthrough_schema = pairs.drop("text", "other_text").schema

        def compute_overlaps(chunk: pa.RecordBatch) -> list:
            get_shingles = lru_cache(maxsize=4)(lambda text: shingle_set(text, width))
            sizes = []
            for pair in zip(
                *(
                    chunk[side].cast(pa.large_binary())
                    for side in ("text", "other_text")
                ),
                strict=True,
            ):
                left, right = (get_shingles(text.as_py()) for text in pair)
                sizes.append(
                    (overlap := len(left & right), len(left) + len(right) - overlap)
                )
            return [
                *(chunk[name] for name in passthrough_schema.names),
                *zip(*sizes, strict=True),
            ]

        compared = map_chunks(
            pairs,
            compute_overlaps,
            f"{passthrough_schema.toDDL()}, intersection long, union long",
        )
        return compared.withColumn(
            "links", 100 * col("intersection") >= self.percent * col("union")
        )


def _total_size(df: DataFrame) -> int:
    return df.agg(F.sum("size")).first()[0] or 0


def _contract_edges(links: DataFrame, components: DataFrame) -> DataFrame:
    """Return the distinct edges between components, so that merging relabels only their centres, not every member."""
    endpoints = ["set", "other"]
    with_centres = look_up(
        links,
        [Lookup.by(components.toDF(end, f"{end}_centre"), end) for end in endpoints],
        spread_by=endpoints,
    )
    return with_centres.select(
        *(coalesce(f"{end}_centre", end).alias(end) for end in endpoints)
    ).distinct()


def _with_component_centres(sets: DataFrame, components: DataFrame) -> DataFrame:
    return join_lookup(sets, components.toDF("set", "centre"), "set").withColumn(
        "centre", coalesce("centre", "set")
    )


def _join_pair_attributes(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return look_up(
        pairs,
        [Lookup.by(sets, "set"), Lookup.by(_rename_as_other(sets), "other")],
        spread_by=["set", "other"],
    )


def _rename_as_other(table: DataFrame, *join_keys: str) -> DataFrame:
    renames = {
        name: f"other_{name}".removesuffix("_set")
        for name in table.columns
        if name not in join_keys
    }
    return table.withColumnsRenamed(renames)


def _get_shared_postings(index: _JoinIndex, members: DataFrame) -> DataFrame:
    """Return the probes and entries of posting lists that span several components, with the columns of ``members``."""
    probes = index.hits.select("signature", "set")
    entries = semi_join(
        index.entries, probes.select("signature").distinct(), spread_by=["set"]
    )
    combined = probes.withColumn("is_probe", lit(True)).unionByName(
        entries.withColumn("is_probe", lit(False))
    )
    postings = store(join_lookup(combined, members, "set"))
    list_stats = postings.groupBy("signature").agg(
        expr("min(centre) != max(centre) AS is_shared")
    )
    return semi_join(
        postings,
        store(list_stats.where("is_shared").select("signature")),
        spread_by=["set"],
    )


def _find_candidate_components(postings: DataFrame) -> DataFrame:
    """Pair each ``set`` with its larger candidate components: ``centre``, ``weight`` and the ``signatures`` to search.

    A set is joined to the components in a posting list rather than to their members, so pairs within a component are
    never generated. If its posting lists together are longer than the component, it scans the component once instead.
    """
    size_bounds = F.min("size").alias("size"), F.max("largest").alias("largest")
    groups = postings.groupBy("signature", "is_probe", "centre", "weight").agg(
        count("*").alias("listed"), *size_bounds
    )
    candidates = skew_join(
        store(_rename_as_other(groups, "signature")), postings, "signature"
    ).where(
        "is_probe != other_is_probe AND (weight, centre) < (other_weight, other_centre) "
        "AND size <= other_largest AND other_size <= largest"
    )
    signatures_sql = f"IF(sum(other_listed) < other_weight, collect_set(signature), array({ALL_MEMBERS}L)) AS signatures"
    by_component = candidates.groupBy(
        "set", col("other_centre").alias("centre"), "other_weight"
    )
    return by_component.agg(expr(signatures_sql)).withColumnRenamed(
        "other_weight", "weight"
    )


def _select_top_pivots(hits: DataFrame) -> DataFrame:
    pivot_pairs = hits.select("set", "length", explode("pivots").alias("other")).where(
        "set != other"
    )
    pivot_weights = pivot_pairs.groupBy("set", "other").agg(
        F.sum("length").alias("weight")
    )
    rank = row_number().over(Window.partitionBy("set").orderBy(desc("weight"), "other"))
    return pivot_weights.withColumn("place", rank).where(col("place") <= PIVOTS_PER_SET)


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    canonical_pairs = candidates.where("set != other").selectExpr(
        "greatest(set, other) AS set", "least(set, other) AS other"
    )
    return store(canonical_pairs.distinct())
