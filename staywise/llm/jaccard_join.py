"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.columns import join_findings, cumulative_sums, unique_column_name
from staywise.llm.components import connected_components
from staywise.llm.shingle_sets import build_shingle_sets
from staywise.llm.signature_tree import link_sets, set_storage_cost, reaches
from staywise.operators.skew import lookup_join
from staywise.session import materialize

MAX_PAGE_DISTANCE = 8


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = False,
    slot_bytes: int = 16 << 20,
    page_tokens: int = 1 << 16,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `leads` and the `document` key for each input row.

    Each document is represented by its distinct shingles of `width` words, with ASCII letters lowercased; a shorter
    text is a single shingle. Two rows are linked when their Jaccard similarity is at least `percent` percent.
    `component_id` is the smallest `doc_id` in the connected component, and `leads` flags that document. Groups are
    exact, barring 64-bit hash collisions. `count_links` adds `n_links`, the number of rows linked to each row. Close
    variants of one text are counted in bulk, but less similar group members must be compared with all the others;
    neither step is needed for grouping alone.

    A null text or one without words has an empty set and no links. Duplicate rows are treated like any other copy,
    and `component_id` is null only if the component has no non-null `doc_id`. Other columns are dropped, and empty
    input returns no rows. `slot_bytes` and `page_tokens` limit per-task memory while counting shingles and
    comparing sets; they do not affect the result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    sets = materialize(
        _assign_set_ids(build_shingle_sets(docs, width, slot_bytes), percent)
    )
    candidates = sets.filter(F.col("set_id").isNotNull())
    leader_sort_key = F.struct(
        F.col("document.doc_id").isNull().alias("anonymous"), "document"
    )
    distinct_sets = materialize(
        candidates.groupBy("set_id", "size", "shared", "tokens", "weights").agg(
            F.count("*").alias("copies"), F.min(leader_sort_key).alias("first")
        )
    )
    sets_with_family = distinct_sets.join(
        _assign_families(distinct_sets, percent), "set_id"
    ).withColumn("component", F.lit(None).cast("long"))
    find_links = _find_all_links if count_links else _find_spanning_links
    groups = _build_duplicate_groups(
        distinct_sets,
        materialize(find_links(sets_with_family, percent, page_tokens)),
        percent,
    )
    docs_with_group = lookup_join(
        sets.select("document", "size", "set_id"),
        groups,
        ["set_id"],
        F.col("document"),
        how="left",
    )
    leader = F.coalesce("leader.document", "document")
    return docs_with_group.select(
        "document.doc_id",
        F.col("size").alias("n_shingles"),
        leader.doc_id.alias("component_id"),
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
        (leader == F.col("document")).alias("leads"),
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest `doc_id` in each `group_near_duplicates` group."""
    leader_col = unique_column_name(docs, "_leader")
    leaders = (
        group_near_duplicates(docs, width, percent)
        .filter("leads")
        .select("document")
        .distinct()
    )
    leader_docs = join_findings(
        docs, leaders, lambda leader: {leader_col: leader.document}
    ).filter(F.col(leader_col).isNotNull())
    return leader_docs.dropDuplicates(["doc_id", leader_col]).drop(leader_col)


def _assign_set_ids(sets: DataFrame, percent: int) -> DataFrame:
    """Assign a `set_id` to each set with enough shared shingles to reach the similarity threshold.

    Sets with the same size and tokens differ only in shingles unique to one text, so they have the same links.
    They get the same id, which collapses any number of exact copies and filled-in templates into a single set.
    """
    sets = sets.withColumn(
        "shared",
        F.aggregate("weights", F.lit(0).cast("long"), lambda acc, weight: acc + weight),
    )
    is_candidate = (F.col("size") > 0) & (
        100 * F.col("shared") >= percent * F.col("size")
    )
    candidate_columns = {
        "set_id": F.xxhash64("size", "tokens"),
        "tokens": F.col("tokens"),
        "weights": F.col("weights"),
    }
    return sets.withColumns(
        {name: F.when(is_candidate, value) for name, value in candidate_columns.items()}
    )


def _assign_families(sets: DataFrame, percent: int) -> DataFrame:
    """Group sets connected by their rarest tokens into families, which the signature tree keeps together.

    This is prefix filtering: for two similar sets, the tokens from the first common one onward weigh at least
    `percent` of either set. Links therefore never cross families, and boilerplate, which sorts last, does not
    merge them.
    """
    set_tokens = sets.select(
        "set_id",
        "size",
        "shared",
        "tokens",
        "weights",
        cumulative_sums(F.col("weights")).alias("ends"),
    )
    set_tokens = set_tokens.select(
        "set_id", "size", "shared", F.inline(F.arrays_zip("tokens", "weights", "ends"))
    )
    suffix_weight = F.col("shared") - F.col("ends") + F.col("weights")
    edges = set_tokens.filter(
        100 * suffix_weight >= percent * F.col("size")
    ).selectExpr("set_id AS a", "tokens AS b")
    return connected_components(edges).toDF("set_id", "family")


def _find_all_links(sets: DataFrame, percent: int, page_tokens: int) -> DataFrame:
    """Count the links within each large family's core in bulk, and find the rest with the signature tree."""
    sets = materialize(sets)
    large_families = _find_large_families(sets, page_tokens)
    if large_families.isEmpty():
        return link_sets(sets, percent, page_tokens)
    core_sets = materialize(
        _find_core_sets(
            materialize(
                lookup_join(
                    sets, large_families, ["family"], F.col("set_id"), "left_semi"
                )
            ),
            percent,
        )
    )
    core_totals = core_sets.groupBy("family").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("members")
    )
    core_links = lookup_join(
        core_sets, core_totals, ["family"], F.col("set_id")
    ).selectExpr("set_id", "root", "members - copies n_links")
    sets_with_component = sets.drop("component").join(
        core_links.selectExpr("set_id", "root AS component"), "set_id", "left"
    )
    return core_links.union(link_sets(sets_with_component, percent, page_tokens))


def _find_core_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets close enough to their family's consensus that every pair of them is linked.

    The consensus consists of the tokens found in a majority of the family's sets. Two sets missing weights x and y
    of it overlap by at least its total weight minus x and y. This bound is linear, so if each set meets the
    threshold when the bound is applied to two sets like itself, the pair meets it too.
    """
    set_tokens = sets.select(
        "set_id",
        "family",
        "size",
        "copies",
        F.inline(F.arrays_zip("tokens", "weights")),
    )
    token_counts = set_tokens.groupBy("family", "tokens", "weights").agg(
        F.count("*").alias("holders")
    )
    counts_with_family_size = lookup_join(
        token_counts, sets.groupBy("family").count(), ["family"], spread=F.col("tokens")
    )
    consensus = materialize(counts_with_family_size.filter("2 * holders > count"))
    consensus_weights = consensus.groupBy("family").agg(F.sum("weights").alias("whole"))
    consensus_tokens = consensus.select("family", "tokens").join(
        consensus_weights, "family"
    )
    matched_tokens = lookup_join(
        set_tokens, consensus_tokens, ["family", "tokens"], spread=F.col("set_id")
    )
    overlaps = matched_tokens.groupBy(
        "set_id", "family", "size", "copies", "whole"
    ).agg(F.sum("weights").alias("held"))
    return overlaps.filter(
        reaches(
            percent, 2 * F.col("held") - F.col("whole"), F.col("size"), F.col("size")
        )
    )


def _find_large_families(sets: DataFrame, page_tokens: int) -> DataFrame:
    return (
        sets.groupBy("family")
        .agg(F.sum(set_storage_cost()).alias("room"))
        .filter(F.col("room") > MAX_PAGE_DISTANCE * page_tokens)
    )


def _find_spanning_links(sets: DataFrame, percent: int, page_tokens: int) -> DataFrame:
    """Return enough links to produce the same connected components as the full similarity join.

    The first pass compares only nearby pages. It fully resolves families within that page distance, and merges most
    of a large near-duplicate group at linear cost. Larger families then get a full traversal, in which the
    signature tree skips sets that are already connected.
    """
    local_links = link_sets(sets, percent, page_tokens, max_distance=MAX_PAGE_DISTANCE)
    large_families = _find_large_families(sets, page_tokens)
    if large_families.isEmpty():
        return local_links
    local_links = materialize(local_links)
    large_family_sets = lookup_join(
        sets.drop("component"),
        large_families,
        ["family"],
        spread=F.col("set_id"),
        how="left_semi",
    )
    return local_links.union(
        link_sets(
            large_family_sets.join(_find_components(local_links), "set_id", "left"),
            percent,
            page_tokens,
        )
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("set_id AS a", "root AS b")).toDF(
        "set_id", "component"
    )


def _build_duplicate_groups(
    sets: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Return `set_id`, `n_links` per copy and the component's `leader` for each set that has links."""
    external_link_counts = links.groupBy("set_id").agg(
        F.sum("n_links").alias("outside")
    )
    n_internal_links = F.when(
        reaches(percent, F.col("shared"), F.col("size"), F.col("size")),
        F.col("copies") - 1,
    )
    linked_sets = materialize(
        sets.join(external_link_counts, "set_id", "left")
        .join(_find_components(links), "set_id", "left")
        .select(
            "set_id",
            "first",
            (F.zeroifnull("outside") + F.zeroifnull(n_internal_links)).alias("n_links"),
            F.coalesce("component", "set_id").alias("component"),
        )
        .filter("n_links > 0")
    )
    leaders = linked_sets.groupBy("component").agg(F.min("first").alias("leader"))
    return lookup_join(
        linked_sets, leaders, ["component"], spread=F.col("set_id")
    ).select("set_id", "n_links", "leader")
